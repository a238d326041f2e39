"""Windows closed by each asset's own clock, against a plain pass over the messages in order."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from comparing import multiset
from quoteflow.operators.windows import parse_quotes
from quoteflow.plans import stream_jobs
from quoteflow.sources.topics import Topic
from quoteflow.streaming.asset_clocks import read_clocked_means, read_late_messages, start_clocked_windows

TEN = dt.timedelta(minutes=10)


def in_order(messages):
    """Expected means and late messages of (asset, event_time, close, offset), in the order of the topic."""
    clocks, windows, late = {}, {}, []
    for asset, time, close, offset in messages:
        if time is None:
            continue
        end = time - dt.timedelta(minutes=time.minute % 10, seconds=time.second, microseconds=time.microsecond) + TEN
        clock = clocks.get(asset)
        if clock is not None and end <= clock - TEN:
            late.append((offset, asset, time, end, clock))
        else:
            windows.setdefault((asset, end), []).append(close)
        clocks[asset] = max(time, clock or time)
    mean = lambda closes: sum(closes) / len(closes) if closes else None
    closed = [(a, end - TEN, end, len(c), mean([x for x in c if x is not None])) for (a, end), c in windows.items() if end <= clocks[a] - TEN]
    return closed, late


def same(rows, expected):
    near = lambda a, b: a == b or (isinstance(a, float) and isinstance(b, float) and (math.isclose(a, b, rel_tol=1e-9) or a != a and b != b))
    found = {tuple(r)[:4]: r[4] for r in rows}
    return len(rows) == len(expected) and all(r[:4] in found and near(found[r[:4]], r[4]) for r in expected)


def stored_order(spark, folder):
    records = spark.read.parquet(f"{folder}/quote_ticks.parquet")
    parsed = parse_quotes(records, keep=["offset", "timestamp"]).orderBy("timestamp", "offset")
    return [(r["Cryptomonnaie"], r["event_time"], r["PrixCloture"], r["offset"]) for r in parsed.collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_topic_in_one_batch(spark, data_dir, scratch, scale):
    folder = f"{data_dir}/{scale}"
    closed, late = in_order(stored_order(spark, folder))
    assert same(stream_jobs.asset_clock_means(spark, folder, scratch).collect(), closed) and len(closed) > 100
    assert multiset(read_late_messages(spark, scratch).collect()) == multiset(late)


def test_small_batches_and_restarts_give_the_same(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    records = spark.read.parquet(f"{folder}/quote_ticks.parquet")
    cuts = records.selectExpr("percentile(unix_micros(timestamp), array(0.2, 0.5, 0.9)) AS q").first()["q"]
    topic = Topic("send-crypto", format="parquet", path=f"{scratch}/topic")
    for low, high in zip([0, *cuts], [*cuts, 2**62]):
        at = F.unix_micros("timestamp")
        records.where((at > low) & (at <= high)).coalesce(1).write.parquet(f"{topic.path}/{int(high)}")
        start_clocked_windows(spark, topic, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    closed, late = in_order(stored_order(spark, folder))
    assert same(read_clocked_means(spark, f"{scratch}/out").collect(), closed)
    assert multiset(read_late_messages(spark, f"{scratch}/out").collect()) == multiset(late)


def test_a_fast_clock_makes_no_other_asset_late(spark, scratch):
    """Made-up messages: one asset's clock runs an hour ahead."""
    start = dt.datetime(2025, 3, 1, 12)
    rows = []
    for i in range(40):
        asset, time = ("fast", start + dt.timedelta(minutes=60 + i)) if i % 2 else (None, start + dt.timedelta(minutes=i))
        rows.append((f'{{"Date":"{time}","Cryptomonnaie":{"null" if asset is None else chr(34) + asset + chr(34)},"PrixCloture":{i}}}'.encode(), i, start + dt.timedelta(minutes=i)))
    topic = Topic("send-crypto", format="parquet", path=f"{scratch}/topic")
    spark.createDataFrame(rows, "value binary, offset bigint, timestamp timestamp").write.parquet(f"{topic.path}/feed")
    start_clocked_windows(spark, topic, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert read_late_messages(spark, f"{scratch}/out").count() == 0
    found = {(r[0], r["window_start"].hour * 60 + r["window_start"].minute): (r["counted"], r[4]) for r in read_clocked_means(spark, f"{scratch}/out").collect()}
    assert found == {(None, 720): (5, 4.0), (None, 730): (5, 14.0), ("fast", 780): (5, 5.0), ("fast", 790): (5, 15.0)}
