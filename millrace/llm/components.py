"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.sinks import materialize


class Forest:
    """Union-find whose roots are the smallest members."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent = self.parent
        root = x
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    def link(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by one link from each member to its smallest relative."""
    forest = Forest()

    def stars() -> pa.RecordBatch:
        pairs = [(x, forest.find(x)) for x in list(forest.parent)]
        columns = np.array([p for p in pairs if p[0] != p[1]], dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], names=["a", "b"])

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            forest.link(a, b)
        if len(forest.parent) > 1_000_000:
            yield stars()
            forest = Forest()
    yield stars()


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a`` and ``b``, both bigint).

    The component is its smallest id.  Tasks contract the links they hold; then links move
    towards the smallest neighbour in alternating rounds (large and small stars) until every
    member points at its component.  Each round is written to the shared checkpoint folder,
    so the plan stays short and lost executors repeat one round at most.
    """
    contract = lambda df: materialize(df.mapInArrow(_local_stars, "a long, b long").distinct(), "components")
    links = contract(links.where("a is not null and b is not null").select("a", "b"))
    while not _settled(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = contract(small.union(least))
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _settled(links: DataFrame) -> bool:
    """True when each member has one link, to an id that has none."""
    twice = links.groupBy("a").count().where("count > 1")
    onward = links.join(links.select(F.col("a").alias("b")), "b", "left_semi")
    return twice.isEmpty() and onward.isEmpty()
