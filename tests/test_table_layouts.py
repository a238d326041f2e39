"""Streams over stored tables that are folders of part files, as Spark writes them."""

import pytest
from pyspark.sql import functions as F

from quoteflow.plans import requests_jobs, stream_jobs

ASSETS = ["A", "B", "A", "A"]


@pytest.fixture
def tables(spark, scratch):
    """Made-up quotes, as topic records and as scoring requests, each in two part files."""
    quote = F.to_json(F.struct(
        F.lit("2025-03-01 10:00:00").alias("Date"), F.col("asset").alias("Cryptomonnaie"), F.lit(1.0).alias("PrixOuverture"),
        F.col("n").cast("double").alias("PrixCloture"), (F.col("n") * 100).cast("double").alias("Volume"),
    ))
    rows = spark.createDataFrame(list(enumerate(ASSETS)), "n bigint, asset string").repartition(2)
    at = F.lit("2025-03-01 10:00:00").cast("timestamp")
    rows.select(
        F.lit(None).cast("binary").alias("key"), F.encode(quote, "UTF-8").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.col("n").alias("offset"), at.alias("timestamp"),
    ).write.parquet(f"{scratch}/quote_ticks.parquet")
    rows.select(F.col("n").alias("request_id"), at.alias("received_at"), quote.alias("body")).write.parquet(f"{scratch}/scoring_requests.parquet")
    return scratch


def test_running_mean(spark, tables):
    assert sorted(map(tuple, stream_jobs.running_mean_close(spark, tables).collect())) == [("A", 3, 5 / 3), ("B", 1, 1.0)]


def test_scored_ticks(spark, tables):
    scored = stream_jobs.score_tick_stream(spark, tables).select("offset", "Predicted_PrixCloture")
    assert sorted(map(tuple, scored.collect())) == [(0, 50.0), (1, 55.0), (2, 60.0), (3, 65.0)]


def test_scored_requests(spark, tables):
    scored = stream_jobs.score_request_stream(spark, tables)
    assert scored.count() == len(ASSETS)
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, requests_jobs.score_publish(spark, tables).collect()))
