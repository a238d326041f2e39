"""Window means in which every asset has a clock of its own.

Spark's watermark follows the latest event time of the whole stream, so one producer whose clock
runs ahead makes everyone else's messages late. Here an asset's clock is the latest event time
among its own messages, in the order of the topic. A message is late if its window has ended by
the clock before it, less the delay. Each window is emitted once, when its asset's clock closes
it; late messages go to a table of their own, with the clock that made them late.

State is one row per asset and one per open window; both are stored per micro-batch, so a replay
starts from what its first attempt had. The clock before each message is a running maximum. It is
taken within the broker hour, and from the hours before by their maxima, so that an asset with
a large share of all messages is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.operators.windows import parse_quotes, window_end_of
from quoteflow.schemas import ASSET, CLOSE, MEAN_CLOSE
from quoteflow.session import with_trigger
from quoteflow.sources.topics import Topic
from quoteflow.sources.batch_state import BatchState

WINDOW_SECONDS = 600
DELAY_SECONDS = 600
MEANS = f"{ASSET} string, window_start timestamp, window_end timestamp, counted bigint, {MEAN_CLOSE} double"
LATE = f"offset bigint, {ASSET} string, event_time timestamp, window_end timestamp, clock timestamp"


def _per_asset(left: DataFrame, right: DataFrame, *on: str, how: str = "left") -> DataFrame:
    """A join by asset, in which null is an asset, and by other columns."""
    keyed = right.withColumn("_asset", F.struct(ASSET)).drop(ASSET)
    return left.withColumn("_asset", F.struct(ASSET)).join(keyed, ["_asset", *on], how).drop("_asset")


def with_clock(messages: DataFrame, clocks: DataFrame) -> DataFrame:
    """Messages (asset, event_time, timestamp, offset) with ``clock``, the latest event time of their
    asset before them, given the ``clocks`` before all of them. The asset's first has none."""
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    hours = messages.groupBy(ASSET, hour).agg(F.max("event_time").alias("latest"))
    earlier = before.partitionBy(ASSET).orderBy("hour")
    hours = _per_asset(hours, clocks).select(ASSET, "hour", F.greatest("clock", F.max("latest").over(earlier)).alias("at_hour"))
    within = before.partitionBy(ASSET, "hour").orderBy("timestamp", "offset")
    running = messages.select("*", hour).withColumn("in_hour", F.max("event_time").over(within))
    return _per_asset(running, hours, "hour").withColumn("clock", F.greatest("at_hour", "in_hour")).drop("hour", "in_hour", "at_hour")


class ClockedWindows:
    """The per-batch function of the stream (pass it to ``foreachBatch``)."""

    def __init__(self, out: str, delay_seconds: int = DELAY_SECONDS, window_seconds: int = WINDOW_SECONDS):
        out = out.rstrip("/")
        self.delay, self.window_seconds = F.make_dt_interval(secs=F.lit(delay_seconds)), window_seconds
        self.clocks = BatchState(f"{out}/state/clocks", f"{ASSET} string, clock timestamp")
        self.open = BatchState(f"{out}/state/windows", f"{ASSET} string, window_end timestamp, counted bigint, closes bigint, total double")
        self.means = BatchState(f"{out}/means", MEANS)
        self.late = BatchState(f"{out}/late", LATE)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        clocks = self.clocks.before(batch.sparkSession, batch_id)
        messages = parse_quotes(batch, keep=["offset", "timestamp"]).where(F.col("event_time").isNotNull())
        messages = messages.select("offset", "timestamp", ASSET, CLOSE, "event_time", window_end_of("event_time", self.window_seconds).alias("window_end"))
        late = F.coalesce(F.col("window_end") <= F.col("clock") - self.delay, F.lit(False))
        messages = with_clock(messages, clocks).withColumn("late", late).drop("timestamp").persist()
        try:
            self.fold(messages, clocks, batch_id)
        finally:
            messages.unpersist()

    def fold(self, messages: DataFrame, clocks: DataFrame, batch_id: int) -> None:
        """Add a batch's messages, marked as late or not, to the clocks and windows; store what is due."""
        spark = messages.sparkSession
        self.late.write(messages.where("late").drop("late", CLOSE), batch_id)
        latest = clocks.unionByName(messages.select(ASSET, F.col("event_time").alias("clock")))
        clocks = self.clocks.write(latest.groupBy(ASSET).agg(F.max("clock").alias("clock")), batch_id)
        new = messages.where(~F.col("late")).groupBy(ASSET, "window_end").agg(
            F.count(F.lit(1)).alias("counted"), F.count(CLOSE).alias("closes"), F.sum(CLOSE).alias("total")
        )
        windows = self.open.before(spark, batch_id).unionByName(new).groupBy(ASSET, "window_end").agg(
            *(F.sum(c).alias(c) for c in ("counted", "closes", "total"))
        )
        windows = _per_asset(windows, clocks, how="inner").withColumn("closed", F.col("window_end") <= F.col("clock") - self.delay)
        start = F.col("window_end") - F.make_dt_interval(secs=F.lit(self.window_seconds))
        self.means.write(windows.where("closed").select(
            ASSET, start.alias("window_start"), "window_end", "counted", F.try_divide("total", "closes").alias(MEAN_CLOSE)
        ), batch_id)
        self.open.write(windows.where(~F.col("closed")).drop("clock", "closed"), batch_id)


def start_clocked_windows(spark: SparkSession, source: Topic, out: str, checkpoint: str, trigger: str | None = "availableNow",
                          delay_seconds: int = DELAY_SECONDS, **source_options: str) -> StreamingQuery:
    """Start the stream from the topic's earliest record, or where ``checkpoint`` left off.

    Micro-batches have to follow the order of the topic, as a topic of one partition gives them;
    within one, broker time and offset give the order. ``source_options`` bound its size."""
    records = source.read_stream(spark, starting="earliest", checkpoint=checkpoint, **source_options)
    writer = records.writeStream.foreachBatch(ClockedWindows(out, delay_seconds)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_clocked_means(spark: SparkSession, out: str) -> DataFrame:
    """All windows emitted so far."""
    means = ClockedWindows(out).means
    return means.read(spark, means.batches(spark))


def read_late_messages(spark: SparkSession, out: str) -> DataFrame:
    """All late messages so far, with the clock that made them late."""
    late = ClockedWindows(out).late
    return late.read(spark, late.batches(spark))
