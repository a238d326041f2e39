"""Mean close per asset over the whole quote topic, kept current as messages arrive.

A streaming aggregation in update mode: the state holds one count and sum
per asset (bounded by the number of assets, not by the messages), and each
micro-batch emits the new row of every asset it touched. The rows are
appended to a Parquet table in a folder owned by the batch id, so a
replayed batch replaces its earlier attempt; the current report is the
latest row of each asset. Every ``WHOLE_EVERY`` batches, a batch writes the
whole report instead, so readers never go back further than that. Event
time plays no part; records that are not JSON objects are skipped, and null
and empty asset names are groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions.messages import is_json_object
from quoteflow.operators.windows import parse_quotes
from quoteflow.schemas import ASSET, CLOSE, MEAN_CLOSE
from quoteflow.session import with_trigger
from quoteflow.sources import fs
from quoteflow.sources.topics import Topic

WHOLE_EVERY = 100


def running_means(records: DataFrame) -> DataFrame:
    """Message count and mean close per asset over records that are JSON objects."""
    parsed = parse_quotes(records, keep=[])
    objects = parsed.where(is_json_object(F.col("json_string")))
    return objects.groupBy(ASSET).agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"), F.avg(CLOSE).alias(MEAN_CLOSE)
    )


class AppendUpdates:
    """The per-batch function: a batch's updated rows go to a folder owned by its id."""

    def __init__(self, out: str):
        self.out = out.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % WHOLE_EVERY == 0:
            earlier = _updates(batch.sparkSession, self.out, before=batch_id)
            batch = _latest(earlier.unionByName(batch.withColumn("batch", F.lit(batch_id))))
        batch.write.mode("overwrite").parquet(f"{self.out}/batch={batch_id}")


def start_running_means(spark: SparkSession, source: Topic, out: str, checkpoint: str,
                        trigger: str | None = "availableNow", starting: str = "earliest", means=running_means,
                        **source_options: str) -> StreamingQuery:
    """Start the running mean in update mode; with ``availableNow`` it drains and stops.

    ``means`` makes the report, with one row per asset, from the topic's records.
    """
    records = source.read_stream(spark, starting=starting, checkpoint=checkpoint, **source_options)
    writer = (
        means(records).writeStream.outputMode("update")
        .foreachBatch(AppendUpdates(out)).option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


def _updates(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The updates of batches (those ``before`` one) from the last finished whole report on."""
    names = (name for name in fs.list_names(spark, out) if name.startswith("batch="))
    batches = sorted(b for b in (int(name.removeprefix("batch=")) for name in names) if before is None or b < before)
    whole = (b for b in reversed(batches) if b % WHOLE_EVERY == 0 and fs.exists(spark, f"{out}/batch={b}/_SUCCESS"))
    first = next(whole, 0)
    return spark.read.option("basePath", out).parquet(*(f"{out}/batch={b}" for b in batches if b >= first))


def current_means(spark: SparkSession, out: str) -> DataFrame:
    """The latest row of every asset in the appended updates."""
    return _latest(_updates(spark, out.rstrip("/")))


def _latest(updates: DataFrame) -> DataFrame:
    values = [c for c in updates.columns if c not in (ASSET, "batch")]
    latest = updates.groupBy(ASSET).agg(F.max_by(F.struct(*values), F.col("batch")).alias("r"))
    return latest.select(ASSET, "r.*")
