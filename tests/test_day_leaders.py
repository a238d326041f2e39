"""Changes of the day's leader, against a plain pass over the messages in order."""

import math

import pytest
from pyspark.sql import functions as F

from comparing import multiset
from quoteflow.operators.windows import parse_quotes
from quoteflow.plans import stream_jobs
from quoteflow.sources.topics import Topic
from quoteflow.streaming.day_leaders import read_leader_changes, start_day_leaders


def in_order(spark, folder):
    records = parse_quotes(spark.read.parquet(f"{folder}/quote_ticks.parquet"), keep=["offset", "timestamp"])
    tops, out = {}, []
    for r in records.orderBy("timestamp", "offset").collect():
        if r["event_time"] is None or r["Cryptomonnaie"] is None or r["Volume"] is None or math.isnan(r["Volume"]):
            continue
        day = r["event_time"].date()
        leader, most = tops.get(day, (None, None))
        if most is None or r["Volume"] > most:
            if r["Cryptomonnaie"] != leader:
                out.append((r["offset"], day, r["timestamp"], r["Cryptomonnaie"], r["Volume"], leader))
            tops[day] = r["Cryptomonnaie"], r["Volume"]
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_topic(spark, data_dir, scratch, scale):
    folder = f"{data_dir}/{scale}"
    found = stream_jobs.live_daily_leaders(spark, folder, scratch).collect()
    assert multiset(found) == multiset(in_order(spark, folder)) and len(found) > 20
    assert Topic("daily-leaders", format="parquet", path=f"{scratch}/daily-leaders").read(spark).count() == len(found)


def test_small_batches_and_restarts_give_the_same(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    records = spark.read.parquet(f"{folder}/quote_ticks.parquet")
    cuts = records.selectExpr("percentile(unix_micros(timestamp), array(0.02, 0.3, 0.6)) AS q").first()["q"]
    topic = Topic("send-crypto", format="parquet", path=f"{scratch}/topic")
    for low, high in zip([0, *cuts], [*cuts, 2**62]):
        at = F.unix_micros("timestamp")
        records.where((at > low) & (at <= high)).coalesce(1).write.parquet(f"{topic.path}/{int(high)}")
        start_day_leaders(spark, topic, f"{scratch}/out", f"{scratch}/checkpoint", trigger="availableNow").awaitTermination()
    assert multiset(read_leader_changes(spark, f"{scratch}/out").collect()) == multiset(in_order(spark, folder))
