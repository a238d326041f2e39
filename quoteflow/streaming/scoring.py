"""Scoring as restartable streams.

``score_messages`` scores quote messages as they arrive on the quote topic;
``start_request_scoring`` validates, scores and routes raw requests as they
land. Both are narrow per-row steps; the model is two coefficients loaded
once on the driver and applied as a column expression.

The request stream writes three outputs per micro-batch (accepted rows,
rejects, and the published messages). Each goes to a folder owned by the
batch id and is written in overwrite mode, so a batch replayed after a
failure replaces its earlier attempt and adds nothing. The batch is cached
for its three writes and released afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions.coerce import allow_duplicate_keys, is_finite
from quoteflow.model.linear import LinearModel
from quoteflow.operators.requests import route_requests
from quoteflow.operators.windows import parse_quotes
from quoteflow.schemas import ASSET, CLOSE, DATE, OPEN, PREDICTED, VOLUME
from quoteflow.session import with_trigger
from quoteflow.sources import fs
from quoteflow.sources.topics import Topic

SCORED_TICK_COLUMNS = ["offset", DATE, ASSET, OPEN, CLOSE, VOLUME, PREDICTED]
SCORED_REQUEST_COLUMNS = ["request_id", DATE, ASSET, OPEN, CLOSE, VOLUME, PREDICTED]


def score_messages(records: DataFrame, model: LinearModel) -> DataFrame:
    """Quote messages with a finite volume, prices as doubles, plus the predicted close."""
    parsed = parse_quotes(records, keep=["offset"])
    typed = parsed.select(
        "offset", DATE, ASSET, *[F.col(c).cast("double").alias(c) for c in (OPEN, CLOSE, VOLUME)]
    )
    return model.score(typed.where(is_finite(F.col(VOLUME)))).select(*SCORED_TICK_COLUMNS)


def start_tick_scoring(spark: SparkSession, source: Topic, out: str, checkpoint: str, model: LinearModel,
                       trigger: str | None = "availableNow", **source_options: str) -> StreamingQuery:
    """Score the quote topic into Parquet at ``out`` (exactly once, resumable from ``checkpoint``)."""
    scored = score_messages(source.read_stream(spark, starting="earliest", checkpoint=checkpoint, **source_options), model)
    writer = scored.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


class RequestBatch:
    """The per-batch function of the request stream (pass it to ``foreachBatch``)."""

    def __init__(self, model: LinearModel, out: str, topic: Topic):
        self.model = model
        self.out = out.rstrip("/")
        self.topic = topic

    def publish(self, accepted: DataFrame, batch_id: int) -> None:
        """Publish the accepted requests of a batch as quote messages."""
        from quoteflow.plans.requests_jobs import scored_message

        self.topic.publish_owned(accepted.select(scored_message(accepted).alias("value")), f"batch-{batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        routed = route_requests(batch).withColumn(
            PREDICTED, F.when(F.col("error").isNull(), self.model.predict(F.col(VOLUME)))
        ).persist()
        try:
            accepted = routed.where(F.col("error").isNull())
            accepted.select(*SCORED_REQUEST_COLUMNS).write.mode("overwrite").parquet(
                f"{self.out}/accepted/batch={batch_id}"
            )
            routed.where(F.col("error").isNotNull()).select("request_id", "body", "error").write.mode(
                "overwrite"
            ).parquet(f"{self.out}/rejects/batch={batch_id}")
            self.publish(accepted, batch_id)
        finally:
            routed.unpersist()


def start_request_scoring(spark: SparkSession, requests_path: str, out: str, checkpoint: str, model: LinearModel,
                          topic: Topic, files: str | None = None, max_files: int | None = None,
                          trigger: str | None = "availableNow", batch_function=None) -> StreamingQuery:
    """Validate, score and route requests landing under ``requests_path`` as a stream.

    ``files`` names those to read there by a glob: files, or folders of part files.
    """
    allow_duplicate_keys(spark)
    reader = spark.readStream.schema("request_id bigint, received_at timestamp, body string")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    requests = reader.parquet(fs.entries_like(requests_path, files) if files else requests_path)
    writer = requests.writeStream.foreachBatch(batch_function or RequestBatch(model, out, topic)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_accepted(spark: SparkSession, out: str) -> DataFrame:
    """Every accepted, scored request written by the request stream under ``out``."""
    return spark.read.parquet(f"{out.rstrip('/')}/accepted").select(*SCORED_REQUEST_COLUMNS)


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Every rejected request written by the request stream under ``out``."""
    return spark.read.parquet(f"{out.rstrip('/')}/rejects").select("request_id", "body", "error")
