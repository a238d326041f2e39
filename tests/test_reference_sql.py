"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import duckdb
import pytest

from quoteflow.plans import daily, model_jobs, ticks

from comparing import multiset

CASES = [
    (daily.dedupe_rows, daily.DISTINCT_QUOTES_SQL),
    (daily.drop_incomplete, daily.COMPLETE_QUOTES_SQL),
    (daily.clean_quotes, daily.CLEAN_QUOTES_SQL),
    (daily.volume_rank, daily.VOLUME_RANK_SQL),
    (daily.daily_top3_volume, daily.DAILY_TOP3_SQL),
    (daily.daily_leader_report, daily.DAILY_LEADERS_SQL),
    (daily.preview_mean_close, daily.PREVIEW_MEAN_CLOSE_SQL),
    (daily.preview_daily_leaders, daily.PREVIEW_DAILY_LEADERS_SQL),
    (daily.cleaning_report, daily.CLEANING_REPORT_SQL),
    (daily.leader_day_counts, daily.LEADER_DAY_COUNTS_SQL),
    (daily.batch_report, daily.MEAN_CLOSE_SQL),
    (daily.one_file_quote_export, daily.CLEAN_QUOTES_SQL),
    (daily.score_quotes, daily.SCORE_QUOTES_SQL),
    (daily.price_volatility, daily.PRICE_VOLATILITY_SQL),
    (model_jobs.fit_linear, model_jobs.FIT_LINEAR_SQL),
    (ticks.decode_payload, ticks.DECODED_PAYLOADS_SQL),
    (ticks.resent_payloads, ticks.RESENT_PAYLOADS_SQL),
]

TABLES = ["daily_quotes", "quote_ticks"]


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    got = job(spark, folder).collect()
    expected = duckdb_rows(folder, sql)
    digits = 4 if job is model_jobs.fit_linear else 6
    assert multiset(got, digits) == multiset(expected, digits)
