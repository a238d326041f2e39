"""Jobs around the windowed mean stream.

``stream_report`` drains the stored quote records through the windowed
stream once and returns what it published on the result topic, decoded.
``replay_window_means`` reads a result topic from its first message.

``watermark_audit`` recomputes, as a batch job over the stored records,
what the stream does when it is fed one clock hour of broker time per
run: the watermark in force for each run (the latest event time seen in
all earlier runs, less the delay), the records it drops as late, and the
windows each run closes. Every step is an aggregate or an equi-join
against a table with one row per hour or per window end, so the audit
grows with the span of time covered, not with the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.operators.windows import WINDOW, parse_quotes, window_end_of
from quoteflow.operators.joins import bounded
from quoteflow.schemas import ASSET, CLOSE, MEAN_CLOSE
from quoteflow.session import checkpoint_root, work_dir
from quoteflow.sources.tables import quote_ticks
from quoteflow.sources.topics import Topic
from quoteflow.streaming.window_report import DELAY, decode_window_means, encode_window_means, run_once

QUOTE_TOPIC = "send-crypto"
RESULT_TOPIC = "data-crypto"


def ticks_topic(folder: str) -> Topic:
    """The stored quote records of ``folder`` read as the quote topic."""
    return Topic(QUOTE_TOPIC, format="parquet", path=folder, files="quote_ticks.parquet")


def stream_report(spark: SparkSession, folder: str, out: str | None = None, dedupe: bool = False) -> DataFrame:
    """One drain-and-stop run of the windowed stream; the emitted window means, decoded."""
    out = out or work_dir(spark, "stream_report")
    sink = Topic(RESULT_TOPIC, format="parquet", path=f"{out}/{RESULT_TOPIC}")
    run_once(spark, ticks_topic(folder), sink, f"{out}/checkpoint", starting="earliest", dedupe=dedupe)
    return decode_window_means(sink.read(spark))


def stream_report_deduped(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The windowed stream with resent payloads (same text, same event time) counted once."""
    return stream_report(spark, folder, out, dedupe=True)


def replay_window_means(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the windowed stream, then read its result topic from the earliest message."""
    out = out or work_dir(spark, "replay")
    stream_report(spark, folder, out)
    sink = Topic(RESULT_TOPIC, format="parquet", path=f"{out}/{RESULT_TOPIC}")
    return decode_window_means(sink.read(spark, starting="earliest"))


# ---------------------------------------------------------------------------
# Watermark audit of hourly runs


def _hourly_records(records: DataFrame) -> DataFrame:
    parsed = parse_quotes(records, keep=["offset", "timestamp"])
    return parsed.select(
        "offset", ASSET, CLOSE, "event_time", F.lit(1).alias("records"),
        F.date_trunc("hour", F.col("timestamp")).alias("run_hour"),
        window_end_of("event_time").alias("window_end"),
    )


def _runs(hourly: DataFrame, delay: str) -> DataFrame:
    """One row per run: its records, latest event time, and the watermark before and after it."""
    per_run = hourly.groupBy("run_hour").agg(
        F.sum("records").alias("records"), F.max("event_time").alias("max_event")
    )
    upto = Window.orderBy("run_hour").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("run_hour").rowsBetween(Window.unboundedPreceding, -1)
    interval = F.expr(f"INTERVAL {delay}")
    return per_run.select(
        "run_hour", "records",
        (F.max("max_event").over(before) - interval).alias("watermark_before"),
        (F.max("max_event").over(upto) - interval).alias("watermark_after"),
    )


def _classified(hourly: DataFrame, delay: str) -> tuple[DataFrame, DataFrame]:
    """Hourly records, or counts of them by run and window, with ``late`` and ``counted``; and the runs."""
    runs = _runs(hourly, delay)
    joined = hourly.join(bounded(runs.select("run_hour", "watermark_before")), "run_hour")
    late = F.col("event_time").isNotNull() & F.col("watermark_before").isNotNull() & (
        F.col("window_end") <= F.col("watermark_before")
    )
    classified = joined.withColumn("late", late).withColumn(
        "counted", F.col("event_time").isNotNull() & ~F.col("late")
    )
    return classified, runs


def _first_closing_run(window_ends: DataFrame, runs: DataFrame) -> DataFrame:
    """For each window end, the first run whose watermark after it reaches that end.

    Both inputs hold one row per hour or per window end; the watermark never
    falls, so a running ``first`` over the two merged in time order finds it.
    """
    marks = runs.where(F.col("watermark_after").isNotNull()).select(
        F.col("watermark_after").alias("t"), F.lit(1).alias("kind"), "run_hour"
    )
    ends = window_ends.select(F.col("window_end").alias("t"), F.lit(0).alias("kind"),
                              F.lit(None).cast("timestamp").alias("run_hour"))
    ahead = Window.orderBy("t", "kind").rowsBetween(0, Window.unboundedFollowing)
    merged = marks.unionByName(ends).withColumn("closing_run", F.first("run_hour", ignorenulls=True).over(ahead))
    return merged.where(F.col("kind") == 0).select(F.col("t").alias("window_end"), "closing_run")


def late_rows_dropped(spark: SparkSession, folder: str, delay: str = DELAY) -> DataFrame:
    """Records the hourly-fed stream drops as late, with their window end and the watermark."""
    classified, _ = _classified(_hourly_records(quote_ticks(spark, folder)), delay)
    return classified.where(F.col("late")).select(
        "offset", ASSET, "event_time", "window_end", F.col("watermark_before").alias("watermark")
    )


def watermark_by_run(spark: SparkSession, folder: str, delay: str = DELAY) -> DataFrame:
    """Per hourly run: records read, counted, dropped as late, windows emitted, watermark after.

    The messages are parsed once, into kept counts by run, asset and window;
    the records of such a count are late together or not at all.
    """
    checkpoint_root(spark)
    by_window = _hourly_records(quote_ticks(spark, folder)).groupBy("run_hour", ASSET, "window_end").agg(
        F.sum("records").alias("records"), F.max("event_time").alias("event_time")
    ).checkpoint()
    classified, runs = _classified(by_window, delay)
    per_run = classified.groupBy("run_hour").agg(
        F.sum(F.when(F.col("counted"), F.col("records"))).alias("counted"),
        F.sum(F.when(F.col("late"), F.col("records"))).alias("dropped_late"),
    )
    windows = classified.where("counted").select(ASSET, "window_end").distinct()
    closing = _first_closing_run(windows.select("window_end").distinct(), runs)
    emitted = (
        windows.join(closing, "window_end").where(F.col("closing_run").isNotNull())
        .groupBy(F.col("closing_run").alias("run_hour")).agg(F.count(F.lit(1)).alias("emitted"))
    )
    return (
        runs.join(per_run, "run_hour", "left").join(emitted, "run_hour", "left")
        .select(
            "run_hour",
            F.col("records").cast("bigint").alias("records"),
            F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted"),
            F.coalesce("dropped_late", F.lit(0)).cast("bigint").alias("dropped_late"),
            F.coalesce("emitted", F.lit(0)).cast("bigint").alias("emitted"),
            "watermark_after",
        )
    )


def restarted_window_means(spark: SparkSession, folder: str, delay: str = DELAY) -> DataFrame:
    """The window means the hourly-fed stream emits over all runs, computed as a batch.

    A window is emitted once the final watermark has reached its end, with
    the mean of the records that were not dropped as late when they arrived.
    """
    return restarted_means_of(quote_ticks(spark, folder), delay)


def restarted_means_of(records: DataFrame, delay: str = DELAY) -> DataFrame:
    """``restarted_window_means`` over any frame of topic records (offset, timestamp, value)."""
    classified, runs = _classified(_hourly_records(records), delay)
    final = runs.agg(F.max("watermark_after").alias("w")).first()["w"]
    counted = classified.where(F.col("counted") & (F.col("window_end") <= F.lit(final)))
    means = counted.groupBy(
        ASSET, F.window("event_time", WINDOW).alias("window")
    ).agg(F.avg(CLOSE).alias(MEAN_CLOSE))
    return means.select(ASSET, F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"), MEAN_CLOSE)


def repair_late_windows(spark: SparkSession, folder: str, delay: str = DELAY, out: str | None = None) -> DataFrame:
    """Windows that lost late records in the hourly-fed stream, with the published mean and
    the mean over all their records; the latter is published to the result topic.

    A window that lost a record had closed by then, so the stream published it if any of
    its records had come in time. Everything follows from one aggregation by window.
    """
    out = out or work_dir(spark, "repaired_windows")
    classified, _ = _classified(_hourly_records(quote_ticks(spark, folder)), delay)
    windows = classified.where(F.col("event_time").isNotNull()).groupBy(ASSET, F.window("event_time", WINDOW).alias("window")).agg(
        F.count_if("late").alias("late_records"),
        F.bool_or("counted").alias("published"),
        F.avg(F.when(F.col("counted"), F.col(CLOSE))).alias("published_mean"),
        F.avg(CLOSE).alias(MEAN_CLOSE),
    ).where("late_records > 0")
    windows.write.mode("errorifexists").parquet(f"{out}/windows")
    repaired = spark.read.parquet(f"{out}/windows")
    Topic(RESULT_TOPIC, format="parquet", path=f"{out}/{RESULT_TOPIC}").publish(encode_window_means(repaired))
    return repaired.select(
        ASSET, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "late_records", "published", "published_mean", MEAN_CLOSE,
    )


# ---------------------------------------------------------------------------
# Other streams over the quote topic and the request feed


def running_mean_close(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Mean close and message count per asset over the whole topic, as kept by the update stream."""
    from quoteflow.streaming.running_mean import current_means, start_running_means

    out = out or work_dir(spark, "running_means")
    start_running_means(spark, ticks_topic(folder), f"{out}/updates", f"{out}/checkpoint").awaitTermination()
    return current_means(spark, f"{out}/updates")


def score_tick_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every quote message with a finite volume, scored by the recipe model, through a resumable stream."""
    from quoteflow.model.linear import LinearModel
    from quoteflow.streaming.scoring import start_tick_scoring

    out = out or work_dir(spark, "scored_ticks")
    model = LinearModel.recipe()
    for _run in range(2):
        start_tick_scoring(spark, ticks_topic(folder), f"{out}/scored", f"{out}/checkpoint", model).awaitTermination()
    return spark.read.parquet(f"{out}/scored")


def score_request_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The scoring job as a resumable stream over the stored requests; the accepted rows.

    The stream runs twice on one checkpoint: the second run finds nothing
    new and adds nothing.
    """
    from quoteflow.model.linear import LinearModel
    from quoteflow.streaming.scoring import read_accepted, start_request_scoring

    out = out or work_dir(spark, "request_stream")
    model_path = f"{out}/model"
    LinearModel.recipe().save(spark, model_path)
    model = LinearModel.load(spark, model_path)
    topic = Topic(QUOTE_TOPIC, format="parquet", path=f"{out}/{QUOTE_TOPIC}")
    for _run in range(2):
        start_request_scoring(spark, folder, f"{out}/scored", f"{out}/checkpoint", model, topic,
                              files="scoring_requests.parquet").awaitTermination()
    return read_accepted(spark, f"{out}/scored")


def scored_window_means(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Scored requests published to an empty quote topic, then averaged by the windowed stream."""
    from quoteflow.plans.requests_jobs import score_publish

    out = out or work_dir(spark, "scored_windows")
    quote_topic = Topic(QUOTE_TOPIC, format="parquet", path=f"{out}/{QUOTE_TOPIC}")
    score_publish(spark, folder, f"{out}/scoring", topic=quote_topic)
    sink = Topic(RESULT_TOPIC, format="parquet", path=f"{out}/{RESULT_TOPIC}")
    run_once(spark, quote_topic, sink, f"{out}/checkpoint", starting="earliest")
    return decode_window_means(sink.read(spark))


def stream_report_live(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The windowed stream on its default trigger, stopped once everything available is processed."""
    from quoteflow.streaming.window_report import run_window_report

    out = out or work_dir(spark, "live_report")
    sink = Topic(RESULT_TOPIC, format="parquet", path=f"{out}/{RESULT_TOPIC}")
    query = run_window_report(spark, ticks_topic(folder), sink, f"{out}/checkpoint", trigger=None)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return decode_window_means(sink.read(spark))


def archive_quote_topic(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every record of the quote topic as kept by the archive stream, which runs on its
    default trigger until everything available is stored."""
    from quoteflow.streaming.archive import read_archive, start_archive

    out = out or work_dir(spark, "topic_archive")
    query = start_archive(spark, ticks_topic(folder), f"{out}/records", f"{out}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_archive(spark, f"{out}/records").select("offset", "partition", "topic", "timestamp", "key", "value", "day")


def asset_clock_means(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Window means over the whole quote topic in which each asset's own clock closes its windows."""
    from quoteflow.streaming.asset_clocks import read_clocked_means, start_clocked_windows

    out = out or work_dir(spark, "asset_clock_means")
    start_clocked_windows(spark, ticks_topic(folder), out, f"{out}/checkpoint").awaitTermination()
    return read_clocked_means(spark, out)


def live_daily_leaders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every change of a day's volume leader on the quote topic, as published while it is followed live."""
    from quoteflow.streaming.day_leaders import read_leader_changes, start_day_leaders

    out = out or work_dir(spark, "daily_leaders")
    topic = Topic("daily-leaders", format="parquet", path=f"{out}/daily-leaders")
    query = start_day_leaders(spark, ticks_topic(folder), out, f"{out}/checkpoint", topic)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_leader_changes(spark, out)
