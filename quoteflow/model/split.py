"""Seeded train/test splits that depend only on row content.

A row's side comes from ``xxhash64(seed, columns...)``, so the split is the
same on every run and on any partitioning; ``randomSplit`` is neither.
Repeated rows hash alike and land on the same side, which keeps copies of
one quote from straddling train and test.

``exact_split`` puts exactly ``ceil(fraction * n)`` rows on the test side
without any global sort or single-task window:

1. rows are counted per hash bucket (2^20 buckets: a table of bounded size,
   written once to the checkpoint folder);
2. the bucket where the running count crosses the target is found there;
3. buckets below it are test, buckets above it are train;
4. inside the boundary bucket, distinct rows are taken in hash order with
   their copy counts, so a row repeated a million times is still one
   aggregated row; every distinct row of that bucket is re-emitted as its
   exact number of test and train copies, generated in chunks spread over
   many tasks, so the row that straddles the target splits exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.session import checkpoint_root

HASH_BITS = 53
BUCKET_BITS = 20
CHUNK = 100_000


def hash_key(cols: list[str], seed: int) -> Column:
    """A non-negative 53-bit key, uniform over rows, from the seed and the row's columns."""
    h = F.xxhash64(F.lit(str(seed)), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << HASH_BITS))


def threshold_split(df: DataFrame, cols: list[str] | None = None, test: float = 0.2,
                    seed: int = 42, flag: str = "is_test") -> DataFrame:
    """``df`` with a boolean ``flag``: true for about ``test`` of the rows."""
    cols = cols or df.columns
    cut = int(test * (1 << HASH_BITS))
    return df.withColumn(flag, hash_key(cols, seed) < F.lit(cut))


def exact_split(df: DataFrame, cols: list[str] | None = None, test: float = 0.2,
                seed: int = 42, flag: str = "is_test") -> DataFrame:
    """``df`` with ``flag`` true for exactly ``ceil(test * n)`` rows."""
    cols = cols or df.columns
    keyed = df.withColumn("_key", hash_key(cols, seed)).withColumn(
        "_bucket", F.shiftright(F.col("_key"), HASH_BITS - BUCKET_BITS)
    )
    per_bucket = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    checkpoint_root(df.sparkSession)
    cumulative = per_bucket.withColumn("_cum", F.sum("_n").over(running)).checkpoint(eager=True)
    total = cumulative.agg(F.sum("_n").alias("n")).first()["n"] or 0
    target = math.ceil(test * total - 1e-9) if total else 0
    if target == 0:
        return df.withColumn(flag, F.lit(False))
    boundary = (
        cumulative.where(F.col("_cum") >= target).orderBy("_bucket").limit(1)
        .select("_bucket", (F.col("_cum") - F.col("_n")).alias("_before")).first()
    )
    b_star, before = boundary["_bucket"], boundary["_before"]
    remaining = target - before

    outside = keyed.where(F.col("_bucket") != b_star).select(
        *[F.col(c) for c in df.columns], (F.col("_bucket") < F.lit(b_star)).alias(flag)
    )
    inside = keyed.where(F.col("_bucket") == b_star)
    distinct_rows = inside.groupBy("_key", *cols).agg(F.count(F.lit(1)).alias("_copies"))
    order = Window.orderBy("_key", *cols).rowsBetween(Window.unboundedPreceding, -1)
    quota = distinct_rows.withColumn("_prior", F.coalesce(F.sum("_copies").over(order), F.lit(0))).withColumn(
        "_test_copies",
        F.greatest(F.lit(0), F.least(F.col("_copies"), F.lit(remaining) - F.col("_prior"))),
    )
    if [c for c in df.columns if c not in cols]:
        raise ValueError("exact_split hashes every column; pass cols=None or all columns")
    return outside.unionByName(_expand_copies(quota, df.columns, flag))


def _expand_copies(groups: DataFrame, columns: list[str], flag: str) -> DataFrame:
    """Re-emit each aggregated row as its test and train copies, in chunks of ``CHUNK``."""
    sides = groups.select(
        *columns,
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("side"), F.col("_test_copies").alias("n")),
                F.struct(F.lit(False).alias("side"), (F.col("_copies") - F.col("_test_copies")).alias("n")),
            )
        ).alias("_s"),
    )
    chunks = sides.select(
        *columns, F.col("_s.side").alias(flag), F.col("_s.n").alias("_n"),
        F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("_s.n") / CHUNK) - 1, F.lit(0)))).alias("_chunk"),
    ).where(F.col("_n") > 0)
    chunks = chunks.repartition(F.col("_chunk"), *[F.col(c) for c in columns], F.col(flag))
    sizes = F.least(F.lit(CHUNK), F.col("_n") - F.col("_chunk") * CHUNK).cast("int")
    return chunks.select(*columns, flag, F.explode(F.array_repeat(F.lit(1), sizes)).alias("_one")).select(*columns, flag)
