"""The whole application at work: requests are scored beside the quote feed, and each asset's
mean close follows both.

Two always-on queries share one quote topic. The first validates and scores requests as they
land, publishes the accepted ones to the topic and sets the others aside. The second reads the
topic, where other producers write too, and keeps a row per asset: its messages, how many of them
came from scored requests, and the mean of the closes they carry. Predicted closes are published
but never averaged.

Scored messages carry their ``request_id``, which tells them from the feed. A replayed batch
publishes nothing twice where the topic is a folder; on Kafka, delivery is at least once.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions.json_text import json_number, json_object, json_string
from quoteflow.functions.messages import is_json_object
from quoteflow.model.linear import LinearModel
from quoteflow.operators.windows import parse_quotes
from quoteflow.schemas import ASSET, CLOSE, DATE, MEAN_CLOSE, OPEN, PREDICTED, QUOTE_MESSAGE, VOLUME
from quoteflow.sources.topics import Topic
from quoteflow.streaming.running_mean import current_means, start_running_means
from quoteflow.streaming.scoring import RequestBatch, start_request_scoring

REQUEST_ID = "request_id"
MESSAGE = T.StructType([*QUOTE_MESSAGE, T.StructField(REQUEST_ID, T.LongType())])


def scored_request_message(accepted: DataFrame) -> F.Column:
    """An accepted request as a quote message: its id, the five quote fields and the prediction."""
    fields = [(REQUEST_ID, F.col(REQUEST_ID).cast("string"))]
    fields += [(name, json_string(F.col(name))) for name in (DATE, ASSET)]
    fields += [(name, json_number(F.col(name))) for name in (OPEN, CLOSE, VOLUME, PREDICTED)]
    return json_object(fields)


class PublishedRequests(RequestBatch):
    """Scores a batch of requests and publishes the accepted ones once."""

    def publish(self, accepted: DataFrame, batch_id: int) -> None:
        self.topic.publish_once(accepted.select(scored_request_message(accepted).alias("value")), f"scored-{batch_id}")


def app_means(records: DataFrame) -> DataFrame:
    """Per asset as written: messages, those from scored requests, and the mean close.

    Records that are not JSON objects are skipped; event time plays no part."""
    objects = parse_quotes(records, MESSAGE, keep=[]).where(is_json_object(F.col("json_string")))
    return objects.groupBy(ASSET).agg(
        F.count(F.lit(1)).alias("messages"), F.count(REQUEST_ID).alias("scored"), F.avg(CLOSE).alias(MEAN_CLOSE)
    )


@dataclass
class LiveApp:
    """Both running queries and the folder of their results."""

    scoring: StreamingQuery
    means: StreamingQuery
    out: str

    def drain(self) -> None:
        """Wait until all requests and messages that are there now have been taken in."""
        self.scoring.processAllAvailable()
        self.means.processAllAvailable()

    def wait(self, poll_seconds: float = 5.0) -> None:
        """Run until one of the queries ends; stop the other, and raise the error of one that failed."""
        try:
            while self.scoring.isActive and self.means.isActive:
                time.sleep(poll_seconds)
        finally:
            self.stop()
        for query in (self.scoring, self.means):
            if query.exception():
                raise query.exception()

    def stop(self) -> None:
        """Stop both queries; they resume from their checkpoints when the app is started again."""
        for query in (self.scoring, self.means):
            query.stop()


def start_live_app(spark: SparkSession, requests_path: str, topic: Topic, out: str, model: LinearModel,
                   request_files: int | None = None, **topic_options: str) -> LiveApp:
    """Start both queries on the default trigger, with results and checkpoints under ``out``.

    ``request_files`` bounds how many files of requests one micro-batch reads; ``topic_options`` do
    the same for the topic (``maxOffsetsPerTrigger`` on Kafka, ``maxFilesPerTrigger`` on folders).
    """
    out = out.rstrip("/")
    scoring = start_request_scoring(
        spark, requests_path, f"{out}/requests", f"{out}/checkpoints/scoring", model, topic, max_files=request_files,
        trigger=None, batch_function=PublishedRequests(model, f"{out}/requests", topic),
    )
    try:
        means = start_running_means(spark, topic, f"{out}/means", f"{out}/checkpoints/means", None, means=app_means, **topic_options)
    except Exception:
        scoring.stop()
        raise
    return LiveApp(scoring, means, out)


def read_means(spark: SparkSession, out: str) -> DataFrame:
    """The current row of each asset."""
    return current_means(spark, f"{out.rstrip('/')}/means")
