"""Ranking quote rows within a day by volume.

Three shapes, each planned for days that hold very many rows:

* ``daily_leader``: the one top-volume row per day: the day's top volume as
  a hash aggregate, the rows holding it by a join against that small table,
  and the tie-break among those candidates only. No task holds a whole day
  and nothing sorts the whole input.
* ``daily_top_k``: the k top rows per day with their rank, as a rank
  filter directly on the window. Spark plans it as a partial
  ``WindowGroupLimit`` before the shuffle, so each day reaches its final
  task with at most k rows per map task.
* ``numbered_within``: every row numbered within its day. A global range
  sort splits even a day that holds a third of all rows over many tasks;
  each row's number is its position in its sorted partition plus the
  count of the same day's rows in earlier partitions, taken from a small
  per-partition count table.

Ties on volume are broken by asset, open and close ascending, which is a
total order on clean (distinct) rows, so results repeat exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.joins import bounded
from quoteflow.schemas import ASSET, CLOSE, DATE, OPEN, RANK, VOLUME

TIE_BREAK = [ASSET, OPEN, CLOSE]


def daily_leader(df: DataFrame, day: str = DATE, order: str = VOLUME, tie_break: list[str] | None = None) -> DataFrame:
    """Exactly one whole row per day: the largest ``order`` value, ties by ``tie_break``.

    The day's top value is a hash aggregate with a primitive buffer
    (partial aggregation before the shuffle); the rows holding it are found
    by joining against that one-row-per-day table, and the tie-break runs
    only on those few candidates. No step sorts the whole input, and exact
    repeats need not be removed first: they cannot change which row leads.
    """
    tie_break = TIE_BREAK if tie_break is None else tie_break
    tops = bounded(df.groupBy(day).agg(F.max(order).alias("_top")))
    candidates = df.join(tops, on=day).where(F.col(order) == F.col("_top")).drop("_top")
    others = [c for c in df.columns if c not in (day, order)]
    ranked_fields = tie_break + [c for c in others if c not in tie_break]
    best = candidates.groupBy(day, order).agg(F.min(F.struct(*[F.col(c) for c in ranked_fields])).alias("_best"))
    cols = [F.col(c) if c in (day, order) else F.col(f"_best.{c}").alias(c) for c in df.columns]
    return best.select(*cols)


def _ordering(order: str, tie_break: list[str]):
    return [F.col(order).desc()] + [F.col(c).asc() for c in tie_break]


def daily_top_k(df: DataFrame, k: int, day: str = DATE, order: str = VOLUME,
                tie_break: list[str] | None = None, rank_col: str = RANK) -> DataFrame:
    """The ``k`` top rows of each day with their rank 1..k."""
    tie_break = TIE_BREAK if tie_break is None else tie_break
    w = Window.partitionBy(day).orderBy(*_ordering(order, tie_break))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def numbered_within(df: DataFrame, day: str = DATE, order: str = VOLUME,
                    tie_break: list[str] | None = None, rank_col: str = RANK) -> DataFrame:
    """Every row with its position 1..n inside its day, by descending ``order``.

    The sorted rows are checkpointed to the shared checkpoint folder so the
    count table and the numbering read the same partitions.
    """
    tie_break = TIE_BREAK if tie_break is None else tie_break
    sort_key = [F.col(day).asc()] + _ordering(order, tie_break)
    spread = (
        df.orderBy(*sort_key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33))
    )
    spread = spread.checkpoint(eager=True)
    counts = spread.groupBy("_part", day).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(day).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bounded(counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    numbered = spread.join(offsets.select("_part", day, "_offset", "_first"), ["_part", day])
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int").alias(rank_col)
    return numbered.select(*[F.col(c) for c in df.columns], rank)


def leader_day_counts(df: DataFrame, key: str = ASSET, day: str = DATE, order: str = VOLUME) -> DataFrame:
    """Per asset, the number of days on which one of its rows has the day's top volume.

    Every row tied for the top leads. The per-day maximum is a small table
    (one row per day, size-checked before it is broadcast); a semi join
    against it keeps the leading rows.
    """
    tops = bounded(df.groupBy(day).agg(F.max(order).alias(order)))
    leading = df.join(tops, [day, order], "left_semi")
    return leading.groupBy(key).agg(F.count_distinct(day).cast("bigint").alias("lead_days"))


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable when ``order_by`` is given (a top-n, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
