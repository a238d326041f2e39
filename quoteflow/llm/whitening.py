"""Whitened embeddings: projections on the main components, scaled to unit variance.

The components come from subspace iteration with a Chebyshev filter. The covariance is never
formed: each step is one pass over the vectors, which multiplies their centred matrix and its
transpose with a block of a few columns. A polynomial recurrence over such passes damps the
part of the spectrum below the block; then QR and a Rayleigh-Ritz projection rotate the block
towards the components, until the residual of each certifies it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.storage import checkpointed

COMPONENTS = 8
SCALE = 1024
SHIFT = 100_000
MOST_STEPS = float(1 << 40)
DEGREE = 8
GROWTH = 1e8
RESIDUAL = 1e-13
SETTLED = 1e-11
SLOW = 60


class Fit(NamedTuple):
    """Number of vectors, their exact sums by dimension, the trace of their covariance, its
    largest eigenvalues and their unit eigenvectors as columns."""

    n: int
    sums: list[int]
    trace: float
    values: np.ndarray
    vectors: np.ndarray


def stepped(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Ids with their vector in whole steps (`steps`, 64-bit numbers as bytes), 1024 to a unit and
    counted from -100000. They are stored, as every pass of the fit reads them.

    A vector is left out if it is null or empty, holds an entry that is null, not finite or over
    2^40 steps, or has another length than most."""
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.transform(vector_col, lambda c: c.cast("double") * SCALE).alias("entries"))
    rows = rows.where(F.forall("entries", lambda c: F.coalesce(F.abs(c) < MOST_STEPS, F.lit(False))) & (F.size("entries") > 0))
    size = rows.groupBy(F.size("entries").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("entries") == (size["size"] if size else 0))
    kind = rows.schema["vec_id"].dataType.simpleString()
    return checkpointed(rows.mapInArrow(_packed, f"vec_id {kind}, steps binary"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            entries = pc.list_flatten(batch.column(1)).to_numpy().reshape(batch.num_rows, -1)
            steps = np.floor(entries).astype(np.int64) + SHIFT
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tobytes() for row in steps], pa.binary())], ["vec_id", "steps"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    steps = batch.column(batch.schema.get_field_index("steps"))
    return np.frombuffer(b"".join(steps.to_pylist()), np.int64).reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """The sum over all vectors of the numbers that `part` makes of a batch; tasks add up their own first."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch)) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    value = F.col("value").cast("decimal(20, 0)") if kind == "long" else F.col("value")
    found = rows.select("steps").mapInArrow(cells, f"cell long, value {kind}").groupBy("cell").agg(F.sum(value).alias("value")).toArrow()
    return found.sort_by("cell")["value"].to_pylist()


def _growth(value: float, middle: float, half: float) -> float:
    """How much one more degree of the polynomial amplifies an eigenvalue."""
    x = max(1.0, (value - middle) / half)
    return x + (x * x - 1) ** 0.5


def fitted(rows: DataFrame, components: int = COMPONENTS) -> Fit:
    """The main components of vectors in steps, to double precision.

    Vectors that vary in fewer dimensions have fewer components; without any vector there are none."""
    first = _summed(rows, lambda x: np.concatenate([x.sum(axis=0), [len(x)]]), "long")
    if not first:
        return Fit(0, [], 0.0, np.zeros(0), np.zeros((0, 0)))
    *sums, n = map(int, first)
    mean = np.array([s / n for s in sums])

    def times_covariance(block: np.ndarray) -> tuple[np.ndarray, float]:
        """The covariance times a block of columns, and its trace."""

        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return np.append(centred.T @ (centred @ block), (centred * centred).sum())

        *cells, squares = np.array(_summed(rows, part)) / n
        return np.array(cells).reshape(block.shape), squares

    size, chance = len(sums), np.random.default_rng(0)
    block = np.linalg.qr(chance.standard_normal((size, min(size, 4 * components))))[0]
    image, trace = times_covariance(block)
    low, before = None, np.inf
    while True:
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = max(values[0], 0.0)
        residual = np.linalg.norm(image - block * values, axis=0)[:components].max()
        if residual <= RESIDUAL * top or before <= SETTLED * top and residual > before / 2:
            keep = values[:components] > SETTLED * top
            return Fit(n, sums, trace, values[:components][keep], block[:, :components][:, keep])
        # The filter damps what lies between `low` and the least value of the block.
        low = 0.9 * max(values[-1], 0.0) if low is None else low / 2 if residual > before / 2 else low
        before = residual
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-9 * top)
        wanted = _growth(values[min(components, len(values)) - 1], middle, half)
        if np.log(residual / (RESIDUAL * top)) > SLOW * np.log(wanted) and block.shape[1] < size:
            # Too flat a spectrum to tell apart with this block.
            more = min(size, 2 * block.shape[1]) - block.shape[1]
            block = np.linalg.qr(np.hstack([block, chance.standard_normal((size, more))]))[0]
            image, low, before = times_covariance(block)[0], None, np.inf
            continue
        degree = int(np.clip(np.log(GROWTH) / np.log(_growth(top, middle, half)), 1, DEGREE))
        last, block = block, (image - middle * block) / half
        for _ in range(degree - 1):
            last, block = block, 2 * (times_covariance(block)[0] - middle * block) / half - last
        block = np.linalg.qr(block / np.linalg.norm(block, axis=0))[0]
        image = times_covariance(block)[0]


def _whitened(x: np.ndarray, fit: Fit) -> np.ndarray:
    return (x - np.array([s / fit.n for s in fit.sums])) @ fit.vectors / np.sqrt(fit.values)


def _deviations(x: np.ndarray, fit: Fit) -> pa.Array:
    """The sum of (n * x - sum)^2 over the dimensions of each vector, exactly."""
    if len(fit.sums) * (2.0 * fit.n * max(float(np.abs(x).max()), 1.0)) ** 2 < 2.0**62:
        total = ((fit.n * x - np.array(fit.sums)) ** 2).sum(axis=1)
        return pa.array(total).cast(pa.decimal128(38, 0))
    exact = [sum((fit.n * int(c) - s) ** 2 for c, s in zip(row, fit.sums)) for row in x.tolist()]
    return pa.array([Decimal(v) if v < 10**38 else None for v in exact], pa.decimal128(38, 0))


def whitened(rows: DataFrame, fit: Fit) -> DataFrame:
    """For each vector in steps and each component, numbered from 1: `whitened`, the projection
    scaled to unit variance; `deviation`, the squared distance from the mean times n^2, exact and
    null from 10^38 on; and `explained`, the component's share of the variance."""

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fit.values)
        for batch in batches:
            if batch.num_rows and k:
                x, each = _matrix(batch), pa.array(np.repeat(np.arange(batch.num_rows), k))
                of = lambda values: pa.array(np.tile(values, batch.num_rows))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(each), of(np.arange(1, k + 1, dtype=np.int32)), _deviations(x, fit).take(each),
                    pa.array(_whitened(x, fit).ravel()), of(fit.values / fit.trace),
                ], ["vec_id", "component", "deviation", "whitened", "explained"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.select("vec_id", "steps").mapInArrow(projected, f"vec_id {kind}, component int, deviation decimal(38, 0), whitened double, explained double")


def identity_error(rows: DataFrame, fit: Fit) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    k = len(fit.values)
    if not k:
        return 0.0

    def part(x: np.ndarray) -> np.ndarray:
        w = _whitened(x, fit)
        return np.append(w.T @ w, w.sum(axis=0))

    cells = np.array(_summed(rows, part)) / fit.n
    products, mean = cells[: k * k].reshape(k, k), cells[k * k :]
    return float(np.abs(products - np.outer(mean, mean) - np.eye(k)).max())


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All stored embeddings, whitened on the eight main components of their covariance, with the
    figures that show the fit. Deviations that no longer fit a long are null here."""
    rows = stepped(spark.read.parquet(f"{folder}/embeddings.parquet"))
    fit = fitted(rows)
    return whitened(rows, fit).select(
        "vec_id", "component", F.lit(fit.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", "explained", F.lit(identity_error(rows, fit)).alias("identity_error"),
    )
