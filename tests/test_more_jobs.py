"""Jobs built on others: backtest, roll-up, retraining, repairs, archive and sales."""

import datetime as dt
import math
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from quoteflow.plans import model_jobs, requests_jobs, stream_jobs, ticks
from quoteflow.streaming.archive import read_archive, start_archive

from comparing import multiset

SCALES = ["sf0.01", "odd"]


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9))


@pytest.mark.parametrize("scale", SCALES)
def test_backtest_matches_reference_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW daily_quotes AS SELECT * FROM read_parquet('{folder}/daily_quotes.parquet')")
    expected = {row[0]: row for row in con.execute(model_jobs.MONTHLY_BACKTEST_SQL).fetchall()}
    got = {row["month"]: tuple(row) for row in model_jobs.monthly_backtest(spark, folder).collect()}
    assert got.keys() == expected.keys() and len(got) > 10
    assert all(close(a, b) for month in got for a, b in zip(got[month][1:], expected[month][1:]))


def test_backtest_of_equal_and_large_volumes(spark, scratch):
    day = lambda month: dt.date(2025, month, 3)
    rows = [(day(1), "A", 1.0, 4.0, 0.1), (day(1), "A", 1.0, 6.0, 0.1), (day(2), "A", 1.0, 5.0, 0.1), (day(3), "A", 1.0, 5.0, 7.0)]
    schema = "Date date, Cryptomonnaie string, PrixOuverture double, PrixCloture double, Volume double"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/equal/daily_quotes.parquet")
    found = sorted(model_jobs.monthly_backtest(spark, f"{scratch}/equal").collect())
    assert [tuple(r)[1:] for r in found] == [(2, 1, 0.0, 5.0, 0.0, 1.0), (3, 1, 0.0, 5.0, 0.0, 1.0)]
    rows = [(day(1 + i // 5), "A", 1.0, 2.0 * i, 1e9 + i) for i in range(10)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/large/daily_quotes.parquet")
    (row,) = model_jobs.monthly_backtest(spark, f"{scratch}/large").collect()
    assert abs(row.slope - 2) < 1e-6 and row.mse < 1e-6 and row.r2 > 1 - 1e-6


@pytest.mark.parametrize("scale", SCALES)
def test_daily_quotes_of_the_topic(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    times = {r.offset: r.event_time for r in ticks.parse_event_time(spark, folder).collect()}
    seen, days = set(), defaultdict(list)
    for r in sorted(ticks.parse_quote_messages(spark, folder).collect(), key=lambda r: r.offset):
        sent = (times[r.offset], *tuple(r)[2:])
        if not any(x is None or x != x for x in sent) and sent not in seen:
            seen.add(sent)
            days[sent[0].date(), sent[1]].append((sent[0], r.offset, *sent[2:]))
    got = {(r.Date, r.Cryptomonnaie): tuple(r)[2:] for r in ticks.topic_to_daily_quotes(spark, folder).collect()}
    assert got.keys() == days.keys()
    for key, rows in days.items():
        rows.sort(key=lambda r: r[:2])
        closes = [r[3] for r in rows]
        expected = rows[0][2], closes[-1], sum(r[4] for r in rows), min(closes), max(closes)
        assert all(close(a, b) for a, b in zip(got[key], expected))


def test_requests_scored_by_the_trained_model(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    rows = requests_jobs.retrain_and_score(spark, folder, f"{scratch}/out").collect()
    trained = model_jobs.train_evaluate(spark, folder).first()
    assert all(close(r.Predicted_PrixCloture, trained.intercept + trained.slope * r.Volume) for r in rows)
    recipe = requests_jobs.score_publish(spark, folder).drop("Predicted_PrixCloture").collect()
    assert multiset([r[:-1] for r in rows], 6) == multiset(recipe, 6)
    metrics = spark.read.parquet(f"{scratch}/out/metrics").first()
    assert close(metrics.mse, trained.mse) and metrics.test_rows == trained.test_rows
    assert requests_jobs.rejects_of(spark, f"{scratch}/out/scoring").count() > 0


@pytest.mark.parametrize("scale", SCALES)
def test_repaired_windows(spark, data_dir, scale, scratch):
    folder = f"{data_dir}/{scale}"
    repaired = stream_jobs.repair_late_windows(spark, folder, out=scratch + "/out").collect()
    assert sum(r.late_records for r in repaired) == stream_jobs.late_rows_dropped(spark, folder).count()
    by_window = lambda rows: {(r.Cryptomonnaie, r.window_start): r.PrixCloture_Moyen for r in rows}
    whole, published = by_window(ticks.tumbling_mean(spark, folder).collect()), by_window(stream_jobs.restarted_window_means(spark, folder).collect())
    for r in repaired:
        key = r.Cryptomonnaie, r.window_start
        assert close(r.PrixCloture_Moyen, whole[key]) and r.published == (key in published)
        assert close(r.published_mean, published.get(key))
    assert spark.read.parquet(f"{scratch}/out/data-crypto/*").count() == len(repaired)


def test_archive_keeps_each_record_once(spark, scratch):
    topic = stream_jobs.Topic("send-crypto", format="parquet", path=f"{scratch}/topic")
    values = lambda *texts: spark.createDataFrame([(t,) for t in texts], "value string")
    topic.publish(values("a", "a", None, ""))
    topic.publish(values("{not json"))
    out, checkpoint = f"{scratch}/archive", f"{scratch}/checkpoint"
    run = lambda: start_archive(spark, topic, out, checkpoint, "availableNow", parts=2, maxFilesPerTrigger="1").awaitTermination()
    run()
    run()
    topic.publish(values("later"))
    run()
    archived = read_archive(spark, out)
    assert multiset(archived.drop("day").collect(), 6) == multiset(topic.read(spark).select(*archived.columns[:-1]).collect(), 6)
    assert archived.count() == 6 and archived.where(~F.col("day").eqNullSafe(F.to_date("timestamp"))).count() == 0
