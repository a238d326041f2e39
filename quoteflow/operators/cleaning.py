"""Cleaning of daily quote rows: exact repeats and incomplete rows.

Both reports of the batch job read the clean table: every distinct row
(all five columns compared, null equal to null and NaN equal to NaN) that
has no null in any column and no NaN in any number. Empty strings,
negative numbers and infinities are values, not gaps, and stay.

The filter is an explicit conjunction of ``IS NOT NULL`` and ``NOT isnan``
so that the null tests reach the Parquet scan as pushed filters; Catalyst
moves it below the de-duplication, so the de-duplication shuffles fewer
rows. Both orders give the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.schemas import ASSET

_FLOATING = (T.DoubleType, T.FloatType)


def complete_predicate(df: DataFrame, subset: list[str] | None = None) -> Column:
    """True where every column of ``subset`` is non-null and, if floating, not NaN."""
    names = subset or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    tests = []
    for name in names:
        c = F.col(name)
        tests.append(c.isNotNull())
        if isinstance(types[name], _FLOATING):
            tests.append(~F.isnan(c))
    return reduce(lambda a, b: a & b, tests)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no null (and no NaN in floating columns) among ``subset``; repeats kept."""
    return df.where(complete_predicate(df, subset))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns.

    A hash aggregate on every column: partial aggregation removes repeats
    before the shuffle, and hashing all columns spreads a hot asset or day
    over all reducers.
    """
    return df.distinct()


def clean_quotes(df: DataFrame) -> DataFrame:
    """The batch job's cleaning: exact repeats removed, then incomplete rows dropped.

    Written in that order; the optimizer moves the null tests below the
    de-duplication and into the scan, which gives the same rows.
    """
    return drop_incomplete(dedupe_rows(df))


def cleaning_report(df: DataFrame, key: str = ASSET) -> DataFrame:
    """Per asset: rows in, distinct rows, repeats, incomplete distinct rows and kept rows.

    First every distinct row is counted once with its copies (a shuffle on
    all columns, so a hot asset spreads), then the per-row facts are summed
    per asset (partial aggregation makes the asset key cheap).
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    complete = complete_predicate(per_row, df.columns)
    return per_row.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
        F.count_if(~complete).cast("bigint").alias("incomplete"),
        F.count_if(complete).cast("bigint").alias("kept"),
    )
