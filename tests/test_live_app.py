"""The live application against plain sums over all messages and accepted requests."""

import json
import math
from collections import defaultdict

import pytest

from comparing import multiset
from quoteflow.model.linear import LinearModel
from quoteflow.sources.topics import Topic
from quoteflow.streaming import live_app
from quoteflow.streaming.live_app import read_means, start_live_app

REQUESTS = "request_id bigint, received_at timestamp, body string"

# Made-up messages and requests, some of them broken on purpose.
FEED = ['{"Cryptomonnaie":"A","PrixCloture":10}', '{"Cryptomonnaie":"A","PrixCloture":10}', '{"Cryptomonnaie":"","PrixCloture":NaN}',
        '{"PrixCloture":Infinity}', '{"Cryptomonnaie":"B","PrixCloture":"x","Predicted_PrixCloture":7}', "[1]", "{broken", "", None]
BODIES = ['{"Cryptomonnaie":"A","PrixCloture":40,"Volume":100}', '{"Cryptomonnaie":"A","PrixCloture":40,"Volume":100}',
          '{"Cryptomonnaie":"C","Volume":"1e3"}', '{"Cryptomonnaie":"A","Volume":"abc"}', "no json", None]


def expected(feed, bodies):
    closes = defaultdict(lambda: [0, 0, []])
    for text in feed:
        try:
            message = json.loads(text or "")
        except ValueError:
            continue
        if isinstance(message, dict):
            row = closes[message.get("Cryptomonnaie")]
            row[0] += 1
            if isinstance(message.get("PrixCloture"), (int, float)):
                row[2].append(float(message["PrixCloture"]))
    for text in bodies[:3]:
        message = json.loads(text)
        row = closes[message["Cryptomonnaie"]]
        row[0], row[1] = row[0] + 1, row[1] + 1
        row[2].append(float(message.get("PrixCloture", 0)))
    return [(asset, n, scored, math.fsum(c) / len(c) if c else None) for asset, (n, scored, c) in closes.items()]


@pytest.fixture
def app_of(spark, scratch):
    topic = Topic("send-crypto", format="parquet", path=f"{scratch}/send-crypto")

    def run():
        app = start_live_app(spark, f"{scratch}/requests", topic, f"{scratch}/app", LinearModel.recipe(), request_files=1, maxFilesPerTrigger="1")
        try:
            app.drain()
        finally:
            app.stop()

    return topic, run


def test_restarts_and_small_batches_change_nothing(spark, scratch, app_of):
    topic, run = app_of
    for part in range(3):
        topic.publish(spark.createDataFrame([(t,) for t in FEED[part::3]], "value string"))
        spark.createDataFrame([(i, None, b) for i, b in enumerate(BODIES) if i % 3 == part], REQUESTS).coalesce(1).write.mode("append").parquet(f"{scratch}/requests")
        run()
    run()
    assert multiset(read_means(spark, f"{scratch}/app").collect()) == multiset(expected(FEED, BODIES))


def test_replayed_batch_publishes_once(spark, scratch, app_of):
    topic, run = app_of
    topic.publish(spark.createDataFrame([(t,) for t in FEED], "value string"))
    spark.createDataFrame(list(zip(range(6), [None] * 6, BODIES)), REQUESTS).coalesce(1).write.parquet(f"{scratch}/requests")
    run()
    batch = live_app.PublishedRequests(LinearModel.recipe(), f"{scratch}/app/requests", topic)
    batch(spark.read.schema(REQUESTS).parquet(f"{scratch}/requests"), 0)
    run()
    assert multiset(read_means(spark, f"{scratch}/app").collect()) == multiset(expected(FEED, BODIES))


def test_both_queries_end_when_one_fails(spark, scratch, app_of):
    topic, _ = app_of
    topic.publish(spark.createDataFrame([("{}",)], "value string"))
    spark.createDataFrame([(1, None, BODIES[0])], REQUESTS).write.parquet(f"{scratch}/requests")
    app = start_live_app(spark, f"{scratch}/requests", topic, f"{scratch}/app", model=None)
    with pytest.raises(Exception, match="NoneType"):
        app.wait(0.2)
    assert not app.scoring.isActive and not app.means.isActive
