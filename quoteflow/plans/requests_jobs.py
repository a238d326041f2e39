"""Scoring jobs over stored price-prediction requests.

``score_publish`` parses every body once and writes the routed requests in
one pass, partitioned by outcome (accepted or rejected); the accepted side
is published to the quote topic as six-field JSON and returned, and the
rejected side is the rejects table with its error codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions import coerce
from quoteflow.functions.messages import quote_json
from quoteflow.model.linear import LinearModel
from quoteflow.operators.requests import form_errors, normalize_requests as normalize, route_requests
from quoteflow.plans.model_jobs import evaluation, train_and_split
from quoteflow.schemas import ASSET, CLOSE, DATE, OPEN, PREDICTED, VOLUME
from quoteflow.session import work_dir
from quoteflow.sources.tables import scoring_requests
from quoteflow.sources.topics import Topic

QUOTE_FIELDS = [DATE, ASSET, OPEN, CLOSE, VOLUME]
SCORED_COLUMNS = ["request_id"] + QUOTE_FIELDS + [PREDICTED]


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    coerce.allow_duplicate_keys(spark)
    return scoring_requests(spark, folder).select("request_id", "received_at", "body")


def scored_message(df: DataFrame) -> F.Column:
    """The six-field JSON the scoring job publishes, null fields kept."""
    return quote_json(
        [(DATE, F.col(DATE), "string"), (ASSET, F.col(ASSET), "string"), (OPEN, F.col(OPEN), "number"),
         (CLOSE, F.col(CLOSE), "number"), (VOLUME, F.col(VOLUME), "number"), (PREDICTED, F.col(PREDICTED), "number")],
    )


def score_routed(routed: DataFrame, model: LinearModel) -> DataFrame:
    """Routed requests with the prediction for accepted ones and an ``outcome`` label."""
    accepted = F.col("error").isNull()
    return routed.select(
        "*",
        F.when(accepted, model.predict(F.col(VOLUME))).alias(PREDICTED),
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def normalize_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The five quote fields of every request whose body is a JSON object, numbers coerced."""
    normalized = normalize(_requests(spark, folder), keep=["request_id"])
    return normalized.where(F.col("_object")).select("request_id", *QUOTE_FIELDS)


def route_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every rejected request with its body and error code, written to its own table."""
    out = out or work_dir(spark, "rejects")
    routed = route_requests(_requests(spark, folder))
    routed.where(F.col("error").isNotNull()).select("request_id", "body", "error").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The entry form's check for every request: an error code, null when it passes."""
    return form_errors(_requests(spark, folder), keep=["request_id"])


def score_publish(spark: SparkSession, folder: str, out: str | None = None, topic: Topic | None = None,
                  model_path: str | None = None, strict: bool = False) -> DataFrame:
    """Validate and score every request; publish accepted ones; keep rejects; return accepted rows.

    With ``strict`` the entry form's stricter rule also rejects requests.
    """
    out = out or work_dir(spark, "score_publish")
    if model_path is None:
        model_path = f"{out}/model"
        LinearModel.recipe().save(spark, model_path)
    model = LinearModel.load(spark, model_path)
    routed_path = f"{out}/routed"
    scored = score_routed(route_requests(_requests(spark, folder), strict=strict), model)
    scored.select(
        "request_id", "received_at", "body", "error", *QUOTE_FIELDS, PREDICTED, "outcome"
    ).write.mode("errorifexists").partitionBy("outcome").parquet(routed_path)
    accepted = spark.read.parquet(routed_path).where(F.col("outcome") == "accepted")
    topic = topic or Topic("send-crypto", format="parquet", path=f"{out}/send-crypto")
    topic.publish(accepted.select(scored_message(accepted).alias("value")))
    return accepted.select(*SCORED_COLUMNS)


def retrain_and_score(spark: SparkSession, folder: str, out: str | None = None, topic: Topic | None = None) -> DataFrame:
    """Train on the daily quotes, save the model, and run ``score_publish`` with the saved one.

    The model's error on the held-out quotes is written to ``metrics`` under ``out``.
    """
    out = out or work_dir(spark, "retrain_and_score")
    model, split, model_path = train_and_split(spark, folder, f"{out}/training")
    evaluation(model, split).write.mode("errorifexists").parquet(f"{out}/metrics")
    return score_publish(spark, folder, f"{out}/scoring", topic, model_path)


def rejects_of(spark: SparkSession, out: str) -> DataFrame:
    """The rejects table written by ``score_publish`` under ``out``."""
    return spark.read.parquet(f"{out}/routed").where(F.col("outcome") == "rejected").select(
        "request_id", "received_at", "body", "error"
    )


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected requests per UTC day of receipt and error code."""
    routed = route_requests(_requests(spark, folder))
    return (
        routed.where(F.col("error").isNotNull())
        .groupBy(F.to_date("received_at").alias("day"), "error")
        .agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
    )


def scored_messages_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The JSON message published for each accepted request, by request id."""
    out = out or work_dir(spark, "score_publish")
    score_publish(spark, folder, out)
    accepted = spark.read.parquet(f"{out}/routed").where(F.col("outcome") == "accepted")
    return accepted.select("request_id", scored_message(accepted).alias("value"))
