"""Approximate nearest neighbours by cosine with multiprobe p-stable hashing.

Vectors are scaled to length 1, where the nearest by cosine is the nearest by distance.
Each of several tables projects them on random normal directions and cuts the projections
into cells.  A query visits the cells of a table in the order of their estimated chance to
hold neighbours (the squared distance from its projections to the cell) until they hold a
fixed share of all rows.  Candidates are compared with the exact cosine of the original
vectors, and the tables' best are merged.

The index covers every row.  Cells with many rows are split into parts that are searched
by separate tasks, so a crowd of copies never lands in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CELL = "array<struct<tab:int,cell:long,part:int>>"
_FOUND = ["query_id", "id", "score"]
_CELL_TYPE = pa.list_(pa.struct([("tab", pa.int32()), ("cell", pa.int64()), ("part", pa.int32())]))


@dataclass(frozen=True)
class Hashing:
    """Parameters of the tables.

    ``share`` is the part of all rows that a query's cells hold in each table: the recall
    is raised with it, or with more tables.  The number of cells depends on ``width`` and
    ``directions`` only: projections of unit vectors stay within the direction's length.
    """

    tables: int = 4
    directions: int = 3
    width: float = 1.2
    share: float = 0.4
    part_rows: int = 20_000
    seed: int = 7

    def projections(self, vectors: np.ndarray) -> np.ndarray:
        """Positions of unit vectors in units of cells: rows x tables x directions."""
        dims = vectors.shape[1]
        rng = np.random.default_rng([self.seed, dims])
        planes = rng.normal(size=(dims, self.tables * self.directions))
        shifts = rng.uniform(size=self.tables * self.directions)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (unit @ planes / self.width + shifts).reshape(len(vectors), self.tables, self.directions)

    def pack(self, cells: np.ndarray) -> np.ndarray:
        """One number for the cell coordinates on all directions of a table."""
        span = 1 << (60 // self.directions)
        return ((cells.astype(np.int64) + span // 2) * span ** np.arange(self.directions)).sum(axis=-1)


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null or zero, all components finite numbers."""
    return (
        vector.isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )


def _matrix(lists: pa.Array) -> np.ndarray:
    values = np.asarray(lists.flatten(), dtype=np.float64)
    return values.reshape(len(lists), -1)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of paired rows; equal vectors always give equal values, wherever they stand."""
    norm = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
    return (a * b).sum(axis=1) / norm


def nearest(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    hashing: Hashing = Hashing(),
) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id, rank, <id_col>, score``.

    ``rows`` are all vectors of one length; a row with the query's own id is no candidate.
    Rank 1 has the largest cosine, ties go to the smaller id.
    Vectors without a direction (``usable``) take no part.  With ``k`` or fewer candidates
    all are returned.  Ids are meant to be unique: of rows that repeat an id one counts.
    """
    spark = rows.sparkSession
    clean = lambda df: df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vec")).where(usable(F.col("vec")))
    queries, rows = clean(queries), clean(rows)

    def cells_of(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int64()))
        packed = hashing.pack(np.floor(hashing.projections(_matrix(vectors))))
        return pa.array(list(packed), pa.list_(pa.int64()))

    cells_of.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    counted = (
        rows.select(F.posexplode(F.arrow_udf(cells_of, "array<long>")("vec")).alias("tab", "cell"))
        .groupBy("tab", "cell").count().orderBy("tab", "cell").collect()
    )
    tab = np.array([c[0] for c in counted], dtype=np.int32)
    cell = np.array([c[1] for c in counted], dtype=np.int64)
    count = np.array([c[2] for c in counted], dtype=np.int64)
    directory = spark.sparkContext.broadcast((tab, cell, count, -(-count // hashing.part_rows)))

    def place(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        """The part of a cell that holds the row, in each table."""
        if not len(vectors):
            return pa.array([], _CELL_TYPE)
        tabs, cells, _, parts = directory.value
        packed = hashing.pack(np.floor(hashing.projections(_matrix(vectors))))
        spread = (np.asarray(ids, dtype=np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        out = [[] for _ in range(len(vectors))]
        for t in range(hashing.tables):
            mine = np.flatnonzero(tabs == t)
            n = parts[mine[np.searchsorted(cells[mine], packed[:, t])]]
            for row, c, p in zip(out, packed[:, t].tolist(), (spread.astype(np.int64) % n).tolist()):
                row.append({"tab": t, "cell": c, "part": p})
        return pa.array(out, _CELL_TYPE)

    place.__annotations__ = {"ids": pa.Array, "vectors": pa.Array, "return": pa.Array}

    def probe(vectors: pa.Array) -> pa.Array:
        """All parts of the cells that a query visits."""
        if not len(vectors):
            return pa.array([], _CELL_TYPE)
        tabs, cells, counts, parts = directory.value
        span = 1 << (60 // hashing.directions)
        corners = (cells[:, None] // span ** np.arange(hashing.directions)) % span - span // 2
        out = []
        for at in hashing.projections(_matrix(vectors)):
            visits = []
            for t in range(hashing.tables):
                mine = np.flatnonzero(tabs == t)
                gap = np.maximum(0, np.maximum(corners[mine] - at[t], at[t] - corners[mine] - 1))
                order = np.argsort((gap**2).sum(axis=1), kind="stable")
                held = np.cumsum(counts[mine[order]])
                # One row more than asked for, because the query's own row may be among them.
                enough = np.searchsorted(held, max(hashing.share * held[-1], k + 1)) + 1 if len(held) else 0
                for i in mine[order[:enough]].tolist():
                    visits += [{"tab": t, "cell": int(cells[i]), "part": p} for p in range(int(parts[i]))]
            out.append(visits)
        return pa.array(out, _CELL_TYPE)

    probe.__annotations__ = {"vectors": pa.Array, "return": pa.Array}

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        """The best ``k`` rows of one part for each query that visits it."""
        found = []
        if asked.num_rows and held.num_rows:
            query_ids, q = np.asarray(asked["id"]), _matrix(asked["vec"].combine_chunks())
            ids, first = np.unique(np.asarray(held["id"]), return_index=True)
            x = _matrix(held["vec"].combine_chunks())[first]
            unit = (x / np.linalg.norm(x, axis=1, keepdims=True)).T
            for a in range(0, len(q), step := max(1, 2_000_000 // len(ids))):
                found.append(_best(query_ids[a:a + step], q[a:a + step], ids, x, unit, k))
        columns = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], _FOUND)

    at = ["at.tab", "at.cell", "at.part"]
    placed = rows.select("id", "vec", F.explode(F.arrow_udf(place, _CELL)("id", "vec")).alias("at"))
    visits = queries.select("id", "vec", F.explode(F.arrow_udf(probe, _CELL)("vec")).alias("at"))
    per_part = (
        visits.select("id", "vec", *at).groupBy("tab", "cell", "part")
        .cogroup(placed.select("id", "vec", *at).groupBy("tab", "cell", "part"))
        .applyInArrow(search, "query_id long, id long, score double")
    )
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        per_part.groupBy("query_id", "id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def _best(query_ids, q, ids, x, unit, k):
    """Query id, row id and exact cosine of the ``k`` best rows of each query, ties to the smaller id."""
    near = q / np.linalg.norm(q, axis=1, keepdims=True) @ unit
    near[query_ids[:, None] == ids] = -2.0
    n = min(k, len(ids))
    floor = np.partition(near, len(ids) - n, axis=1)[:, len(ids) - n]
    # The matrix product rounds differently for equal vectors, so near ties stay in for the exact measure.
    i, j = np.nonzero((near >= floor[:, None] - 1e-9) & (near > -1.5))
    score = np.concatenate([np.zeros(0)] + [_cosines(q[i[b:b + 50_000]], x[j[b:b + 50_000]]) for b in range(0, len(i), 50_000)])
    order = np.lexsort([ids[j], -score, i])
    i, j, score = i[order], j[order], score[order]
    top = np.arange(len(i)) - np.searchsorted(i, i) < k
    return query_ids[i[top]], ids[j[top]], score[top]
