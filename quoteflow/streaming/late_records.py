"""The records that the windowed report drops as late, kept in a table of their own.

Spark counts the rows that a watermark drops but doesn't say which they were. This stream reads
the same topic in the same micro-batches and applies the same rule: a record is late if its
window has ended by the latest event time of all earlier micro-batches, less the delay. It
stores that watermark with each batch, so restarts and replays judge each record alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.operators.windows import parse_quotes, window_end_of
from quoteflow.schemas import ASSET
from quoteflow.session import with_trigger
from quoteflow.sources.topics import Topic
from quoteflow.sources.batch_state import BatchState
from quoteflow.streaming.window_report import DELAY

LATE = f"offset bigint, {ASSET} string, event_time timestamp, window_end timestamp, watermark timestamp"


class LateRecords:
    """The per-batch function of the stream (pass it to ``foreachBatch``)."""

    def __init__(self, out: str, delay: str = DELAY):
        out, self.delay = out.rstrip("/"), F.expr(f"INTERVAL {delay}")
        self.seen = BatchState(f"{out}/state", "latest timestamp")
        self.late = BatchState(f"{out}/late", LATE)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.seen.before(batch.sparkSession, batch_id)
        (latest,) = before.first() or (None,)
        records = parse_quotes(batch, keep=["offset"]).select("offset", ASSET, "event_time", window_end_of("event_time").alias("window_end"))
        watermark = F.lit(latest).cast("timestamp") - self.delay
        self.late.write(records.withColumn("watermark", watermark).where(F.col("window_end") <= F.col("watermark")), batch_id)
        times = records.select(F.col("event_time").alias("latest")).unionByName(before)
        self.seen.write(times.agg(F.max("latest").alias("latest")), batch_id)


def start_late_records(spark: SparkSession, source: Topic, out: str, checkpoint: str, trigger: str | None = "availableNow",
                       delay: str = DELAY, **source_options: str) -> StreamingQuery:
    """Start keeping late records. Give it the windowed report's schedule and ``source_options``, so
    that both cut the topic into the same micro-batches."""
    records = source.read_stream(spark, starting="earliest", checkpoint=checkpoint, **source_options)
    writer = records.writeStream.foreachBatch(LateRecords(out, delay)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_late_records(spark: SparkSession, out: str) -> DataFrame:
    """All late records so far, with the end of their window and the watermark that had passed it."""
    late = LateRecords(out).late
    return late.read(spark, late.batches(spark))
