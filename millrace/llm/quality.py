"""Document quality by regularised quadratic discriminant analysis.

A document is described by statistics of its whole text, transformed to be roughly normal.
Each class keeps the mean and covariance of these statistics; the covariance is shrunk
towards a multiple of the identity, and its Cholesky factor is computed once.  The score
is the probability that the difference of the two log densities gives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = (
    "upper-case share of letters", "symbol share", "sentence mark share", "digit share", "line break share",
    "mean word length", "distinct share of words", "distinct share of lines", "words ending in a mark",
    "share of the commonest word",
)

# Classes of bytes, by which a text is counted.
_CLASS = np.full(256, 6, dtype=np.int64)  # letters outside ASCII
_CLASS[:128] = 3  # symbols
_CLASS[[ord(c) for c in ".,;:'\"()-?"]] = 2
_CLASS[ord("0"):ord("9") + 1] = 4
_CLASS[ord("a"):ord("z") + 1] = 0
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[[9, 11, 12, 32]] = 5
_CLASS[[10, 13]] = 7


def _logit(part: float, whole: float) -> float:
    """Log odds of a share, with half a case on either side so that 0 and 1 stay finite."""
    return math.log((part + 0.5) / (max(whole - part, 0.0) + 0.5))


def describe(text: str | None) -> list[float]:
    """The transformed statistics of one whole text; a null text counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    lower, upper, marks, symbols, digits, _, other, breaks = np.bincount(
        _CLASS[np.frombuffer(data, dtype=np.uint8)], minlength=8
    ).tolist()
    words = data.split()
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = [line for line in data.split(b"\n") if line]
    n = len(data)
    return [
        _logit(upper, upper + lower),
        _logit(symbols, n),
        _logit(marks, n),
        _logit(digits, n),
        _logit(breaks, n),
        math.log1p((n - breaks) / (len(words) + 1)),
        _logit(len(counts), len(words)),
        _logit(len(set(lines)), len(lines)),
        _logit(sum(not word[-1:].isalnum() and word[-1] < 128 for word in words), len(words)),
        _logit(max(counts.values(), default=0), len(words)),
    ]


def statistics(text: Column) -> Column:
    """``describe`` as an ``array<double>`` column."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([describe(t.as_py()) for t in texts], pa.list_(pa.float64()))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<double>")(text)


@dataclass(frozen=True)
class ClassDensity:
    """A normal density with the Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, x: np.ndarray) -> np.ndarray:
        whitened = np.linalg.solve(self.factor, (x - self.mean).T)
        return math.log(self.prior) - np.log(np.diag(self.factor)).sum() - 0.5 * (whitened**2).sum(axis=0)


def fit(labelled: DataFrame, features_col: str = "features", label_col: str = "label", shrinkage: float = 0.05) -> dict[int, ClassDensity]:
    """Class densities from all labelled rows; rows with a null label or features teach nothing.

    Every task adds up counts, sums and products of its rows, so the shuffle and the driver
    see a few hundred numbers per task whatever the number of rows.
    """
    p = len(FEATURES)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            labels = np.asarray(batch.column(0), dtype=np.int64)
            x = np.asarray(batch.column(1).flatten(), dtype=np.float64).reshape(-1, p)
            rows = np.column_stack([np.ones(len(x)), x])
            for label in np.unique(labels).tolist():
                part = rows[labels == label]
                totals[label] = totals.get(label, 0) + part.T @ part
        for label, total in totals.items():
            size = total.size
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * size, pa.int64()), pa.array(range(size), pa.int32()), pa.array(total.ravel())],
                names=["label", "cell", "value"],
            )

    pairs = labelled.select(F.col(label_col).cast("long").alias("label"), F.col(features_col).alias("features"))
    cells = (
        pairs.where("label is not null and features is not null")
        .mapInArrow(moments, "label long, cell int, value double")
        .groupBy("label", "cell").agg(F.sum("value").alias("value")).collect()
    )
    grids: dict[int, np.ndarray] = {}
    for label, cell, value in cells:
        grids.setdefault(label, np.zeros((p + 1) ** 2))[cell] = value
    total = sum(grid[0] for grid in grids.values())
    densities = {}
    for label, grid in sorted(grids.items()):
        grid = grid.reshape(p + 1, p + 1)
        n, mean = grid[0, 0], grid[0, 1:] / grid[0, 0]
        covariance = grid[1:, 1:] / n - np.outer(mean, mean)
        # One row has no spread of its own, so the identity's part never falls to nothing.
        target = np.eye(p) * max(np.trace(covariance) / p, 1e-3)
        weight = max(shrinkage, min(1.0, p / n))
        densities[label] = ClassDensity(n / total, mean, np.linalg.cholesky((1 - weight) * covariance + weight * target))
    return densities


def score(spark: SparkSession, features: Column, densities: dict[int, ClassDensity], good: int = 1) -> Column:
    """Probability from 0 to 1 that a document is of class ``good`` against all other classes.

    With no labelled rows at all it is 0.5; with rows of one class only, 1 or 0.
    """
    shared = spark.sparkContext.broadcast(densities)

    def run(lists: pa.Array) -> pa.Array:
        model = shared.value
        if not len(lists) or good not in model or len(model) == 1:
            return pa.array([0.5 if not model else float(good in model)] * len(lists), pa.float64())
        x = np.asarray(lists.flatten(), dtype=np.float64).reshape(len(lists), -1)
        own = model[good].log_density(x)
        rest = np.logaddexp.reduce([d.log_density(x) for label, d in model.items() if label != good])
        return pa.array(1.0 / (1.0 + np.exp(np.clip(rest - own, -500, 500))))

    run.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")(features)
