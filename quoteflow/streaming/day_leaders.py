"""The daily volume leader, followed live: one message each time another asset takes a day's lead.

A day's top record is the one with the largest volume so far, the earlier one on a tie. State is
the top record of each day, stored per micro-batch. Within a micro-batch only records that beat all
before them matter, and these are few; they are found per broker hour first, so that a busy day
is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions.messages import quote_json
from quoteflow.operators.windows import parse_quotes
from quoteflow.schemas import ASSET, VOLUME
from quoteflow.session import with_trigger
from quoteflow.sources.batch_state import BatchState
from quoteflow.sources.topics import Topic

TOP = f"day date, timestamp timestamp, offset bigint, {ASSET} string, {VOLUME} double"
CHANGE = f"offset bigint, day date, timestamp timestamp, {ASSET} string, {VOLUME} double, previous_leader string"


def new_tops(records: DataFrame, tops: DataFrame) -> DataFrame:
    """Records (day, timestamp, offset, asset, volume) that beat all of their day before them, given
    the top record of each day so far."""
    records = records.withColumn("hour", F.date_trunc("hour", "timestamp"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    hours = records.groupBy("day", "hour").agg(F.max(VOLUME).alias("most"))
    hours = hours.join(tops.select("day", F.col(VOLUME).alias("top")), "day", "left")
    hours = hours.select("day", "hour", F.greatest("top", F.max("most").over(before.partitionBy("day").orderBy("hour"))).alias("at_hour"))
    in_hour = F.max(VOLUME).over(before.partitionBy("day", "hour").orderBy("timestamp", "offset"))
    running = records.withColumn("in_hour", in_hour).join(hours, ["day", "hour"])
    to_beat = F.greatest("at_hour", "in_hour")
    return running.where(to_beat.isNull() | (F.col(VOLUME) > to_beat)).select(*tops.columns)


class LeaderChanges:
    """The per-batch function of the stream (pass it to ``foreachBatch``)."""

    def __init__(self, out: str, topic: Topic | None = None):
        out = out.rstrip("/")
        self.topic = topic
        self.tops = BatchState(f"{out}/state", TOP)
        self.changes = BatchState(f"{out}/changes", CHANGE)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        tops = self.tops.before(batch.sparkSession, batch_id)
        records = parse_quotes(batch, keep=["offset", "timestamp"]).select(
            F.to_date("event_time").alias("day"), "timestamp", "offset", ASSET, F.col(VOLUME).cast("double").alias(VOLUME)
        )
        eligible = records.where(F.col("day").isNotNull() & F.col(ASSET).isNotNull() & F.col(VOLUME).isNotNull() & ~F.isnan(VOLUME))
        # Each top beats the one before it, so volumes give the order of a day's tops.
        competing = tops.withColumn("new", F.lit(False)).unionByName(new_tops(eligible, tops).withColumn("new", F.lit(True))).persist()
        try:
            previous = F.lag(ASSET).over(Window.partitionBy("day").orderBy(VOLUME))
            changed = competing.withColumn("previous_leader", previous).where(F.col("new") & ~F.col(ASSET).eqNullSafe(F.col("previous_leader")))
            changed = self.changes.write(changed.select("offset", "day", "timestamp", ASSET, VOLUME, "previous_leader"), batch_id)
            if self.topic is not None:
                self.topic.publish_once(changed.select(change_message().alias("value")), f"leaders-{batch_id}")
            self.tops.write(competing.groupBy("day").agg(F.max_by(F.struct(*tops.columns[1:]), VOLUME).alias("top")).select("day", "top.*"), batch_id)
        finally:
            competing.unpersist()


def change_message() -> F.Column:
    """A change of leader as a JSON message."""
    return quote_json([
        ("day", F.col("day"), "date"), (ASSET, F.col(ASSET), "string"), (VOLUME, F.col(VOLUME), "number"),
        ("previous_leader", F.col("previous_leader"), "string"),
    ])


def start_day_leaders(spark: SparkSession, source: Topic, out: str, checkpoint: str, topic: Topic | None = None,
                      trigger: str | None = None, **source_options: str) -> StreamingQuery:
    """Follow the leaders from the topic's earliest record, or from where ``checkpoint`` left off, until
    stopped. Changes are kept under ``out`` and published to ``topic`` if given.

    Micro-batches have to follow the order of the source topic."""
    records = source.read_stream(spark, starting="earliest", checkpoint=checkpoint, **source_options)
    writer = records.writeStream.foreachBatch(LeaderChanges(out, topic)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_leader_changes(spark: SparkSession, out: str) -> DataFrame:
    """All changes of leader so far."""
    changes = LeaderChanges(out).changes
    return changes.read(spark, changes.batches(spark))
