"""Batch jobs over stored quote-topic records.

They read the ``quote_ticks`` table (what a topic reader returns) and run
the same parsing the windowed stream runs, so their results are what the
stream sees: decoded payloads, parsed fields, event times, the records
that can never be windowed, window means, the day's top message and the
payloads the producer resent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.messages import decode_payload as decode
from quoteflow.operators.cleaning import drop_incomplete
from quoteflow.operators.joins import bounded
from quoteflow.operators.windows import (
    flatten_window,
    parse_quotes,
    quarantine_reason,
    tumbling_mean as window_mean,
    window_mean_json,
)
from quoteflow.schemas import ASSET, CLOSE, DATE, MEAN_CLOSE, OPEN, VOLUME
from quoteflow.session import work_dir
from quoteflow.sources.tables import quote_ticks

MESSAGE_FIELDS = [DATE, ASSET, OPEN, CLOSE, VOLUME]


def parsed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """The stored records parsed as the stream parses them: offset, text, fields, event time."""
    return parse_quotes(quote_ticks(spark, folder))


def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's offset and its value bytes as UTF-8 text."""
    return quote_ticks(spark, folder).select("offset", decode("value").alias("json_string"))


def parse_quote_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's offset and the five message fields (prices as 32-bit floats)."""
    return parsed_ticks(spark, folder).select("offset", *MESSAGE_FIELDS)


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's offset and event time (null unless the date text is exactly yyyy-MM-dd HH:mm:ss)."""
    return parsed_ticks(spark, folder).select("offset", "event_time")


def quarantine_bad_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Records that can never enter a window, with the reason, written to their own table."""
    out = out or work_dir(spark, "quarantine")
    parsed = parsed_ticks(spark, folder)
    bad = parsed.select("offset", quarantine_reason(parsed).alias("reason"), "json_string").where(
        F.col("reason").isNotNull()
    )
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def tumbling_mean(spark: SparkSession, folder: str, size: str = "10 minutes") -> DataFrame:
    """Mean close per asset in every epoch-aligned window of ``size``, however late its records."""
    return flatten_window(window_mean(parsed_ticks(spark, folder), size)).select(
        ASSET, "window_start", "window_end", MEAN_CLOSE
    )


def hourly_mean_close(spark: SparkSession, folder: str) -> DataFrame:
    """Mean close per asset and clock hour of event time."""
    return tumbling_mean(spark, folder, "1 hour")


def window_means_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each window mean with the JSON message the result topic carries for it."""
    means = window_mean(parsed_ticks(spark, folder))
    return means.select(ASSET, F.col("window.start").alias("window_start"), window_mean_json(means).alias("value"))


def daily_leader_from_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of event time, one message with the day's largest volume.

    The day's top volume is a hash aggregate (partial before the shuffle);
    the messages holding it are found by a join against that small,
    size-checked table, and the lowest offset among them is kept. No step
    sorts the messages or gathers a day in one task.
    """
    parsed = parsed_ticks(spark, folder)
    eligible = parsed.where(
        F.col("event_time").isNotNull() & F.col(ASSET).isNotNull()
        & F.col(VOLUME).isNotNull() & ~F.isnan(VOLUME)
    ).select("offset", ASSET, F.col(VOLUME).cast("double").alias(VOLUME), F.to_date("event_time").alias("day"))
    tops = bounded(eligible.groupBy("day").agg(F.max(VOLUME).alias("_top")))
    candidates = eligible.join(tops, "day").where(F.col(VOLUME) == F.col("_top"))
    best = candidates.groupBy("day", VOLUME).agg(F.min(F.struct("offset", ASSET)).alias("b"))
    return best.select("day", F.col("b.offset").alias("offset"), F.col(f"b.{ASSET}").alias(ASSET), VOLUME)


def topic_to_daily_quotes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The quote topic as daily quote rows, written as a dataset that the batch reports read.

    Per UTC day of event time and asset: first open, last close, summed volume, lowest and
    highest close. Messages that lack a value are left out. A message sent again counts
    once, at its lowest offset; both steps combine rows before they are shuffled.
    """
    fields = ["event_time", ASSET, OPEN, CLOSE, VOLUME]
    parsed = parsed_ticks(spark, folder).select("offset", *fields)
    sent = drop_incomplete(parsed, fields).groupBy(*fields).agg(F.min("offset").alias("offset"))
    at = F.struct("event_time", "offset")
    number = lambda name: F.col(name).cast("double")
    days = sent.groupBy(F.to_date("event_time").alias(DATE), ASSET).agg(
        F.min_by(number(OPEN), at).alias(OPEN), F.max_by(number(CLOSE), at).alias(CLOSE), F.sum(number(VOLUME)).alias(VOLUME),
        F.min(number(CLOSE)).alias("PrixMin"), F.max(number(CLOSE)).alias("PrixMax"),
    )
    out = out or work_dir(spark, "daily_quotes")
    days.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def resent_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads sent more than once: text, copies, first and last offset.

    Records are grouped by a SHA-256 digest and the byte length of their
    payload, so the grouping carries a few dozen bytes per record instead of
    payloads that may hold kilobytes of notes. The text of each repeated
    payload is then fetched from its first offset (offsets are unique).
    """
    ticks = quote_ticks(spark, folder).where(F.col("value").isNotNull())
    digests = ticks.select("offset", F.sha2(F.col("value"), 256).alias("_digest"), F.length("value").alias("_size"))
    repeated = digests.groupBy("_digest", "_size").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    ).where(F.col("copies") >= 2)
    # The digest is checked again on the joined rows, so a repeated offset
    # could never attach another record's text to a group.
    texts = ticks.join(repeated, ticks["offset"] == repeated["first_offset"]).where(
        F.sha2(F.col("value"), 256) == F.col("_digest")
    ).dropDuplicates(["_digest", "_size"])
    return texts.select(decode("value").alias("json_string"), "copies", "first_offset", "last_offset")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over a view named quote_ticks).

DECODED_PAYLOADS_SQL = 'SELECT "offset", decode(value) AS json_string FROM quote_ticks'

RESENT_PAYLOADS_SQL = """
SELECT decode(value) AS json_string, CAST(count(*) AS BIGINT) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM quote_ticks WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""


def message_lateness(spark: SparkSession, folder: str, delay_seconds: int = 600) -> DataFrame:
    """Per asset, how far broker time trails event time: the evidence for a watermark delay.

    For every message with an event time: the lag in seconds from its event
    time to its broker timestamp. Per asset: messages, median, 95th and 99th
    percentile (approximate, from mergeable sketches, so a hot asset costs
    no more than any other) and maximum lag, and the share of messages whose
    lag exceeds ``delay_seconds`` (those a stream with that watermark delay
    risks dropping). Null and empty asset names are groups of their own.
    """
    parsed = parse_quotes(quote_ticks(spark, folder), keep=["offset", "timestamp"])
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    timed = parsed.where(F.col("event_time").isNotNull()).select(ASSET, lag.alias("lag"))
    quantiles = F.percentile_approx("lag", [0.5, 0.95, 0.99], 10_000)
    summary = timed.groupBy(ASSET).agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        quantiles.alias("_q"),
        F.max("lag").alias("max_lag_s"),
        F.avg((F.col("lag") > delay_seconds).cast("double")).alias("share_over_delay"),
    )
    return summary.select(
        ASSET, "messages",
        F.col("_q")[0].alias("p50_lag_s"), F.col("_q")[1].alias("p95_lag_s"), F.col("_q")[2].alias("p99_lag_s"),
        "max_lag_s", "share_over_delay",
    )
