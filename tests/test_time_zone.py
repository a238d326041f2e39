"""Message times are UTC text, whatever zone the caller's session is in."""

import pytest

from quoteflow.plans import stream_jobs

from comparing import multiset


@pytest.mark.parametrize("job", [stream_jobs.stream_report, stream_jobs.archive_quote_topic])
def test_same_rows_in_new_york(spark, data_dir, job):
    folder = f"{data_dir}/sf0.001"
    abroad = spark.newSession()
    abroad.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert multiset(job(abroad, folder).collect()) == multiset(job(spark, folder).collect())
