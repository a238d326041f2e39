"""Physical plans: the shapes the jobs rely on to scale."""

import pytest

from quoteflow.plans import daily, requests_jobs, stream_jobs, ticks


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    text = plan(daily.daily_top3_volume(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_cleaning_pushes_null_tests_to_the_scan(spark, data_dir):
    text = plan(daily.clean_quotes(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(Date), IsNotNull(Cryptomonnaie)" in text


def test_leader_is_a_hash_aggregate_and_a_broadcast_join(spark, data_dir):
    text = plan(daily.daily_leaders(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in text
    assert "WindowGroupLimit" not in text and "rangepartitioning" not in text


@pytest.mark.parametrize(
    "job",
    [daily.batch_report, daily.volume_rank, ticks.tumbling_mean, ticks.daily_leader_from_ticks,
     requests_jobs.require_fields, requests_jobs.reject_summary],
)
def test_no_python_evaluation_per_row(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_payloads_are_parsed_once(spark, data_dir):
    df = ticks.tumbling_mean(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_json") == 1


def test_watermark_report_parses_no_message_again(spark, data_dir):
    text = plan(stream_jobs.watermark_by_run(spark, f"{data_dir}/sf0.001"))
    assert "from_json" not in text and "FileScan" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(ticks.resent_payloads(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<offset:bigint,value:binary>" in text and "BroadcastHashJoin" in text
