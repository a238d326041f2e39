"""Reports kept current file by file equal those of one batch run over all files."""

import datetime as dt
import math

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from comparing import multiset
from quoteflow.operators import cleaning
from quoteflow.schemas import ASSET, DATE, QUOTE, QUOTE_COLUMNS, VOLUME
from quoteflow.streaming import report_upkeep
from quoteflow.streaming.report_upkeep import ReportUpkeep, read_leader_report, read_mean_report, start_report_upkeep


def day(n):
    return dt.date(2025, 3, n)


# Made-up quotes: repeats within a file and across files, gaps, a tie, an infinite volume and a late correction.
FILES = [
    [(day(1), "A", 1.0, 10.0, 5.0), (day(1), "A", 1.0, 10.0, 5.0), (day(1), "B", 1.0, 20.0, 7.0)],
    [(day(1), "A", 1.0, 10.0, 5.0), (day(2), "A", 1.0, 40.0, math.nan), (None, "B", 1.0, 1.0, 1.0)],
    [(day(2), " B", 1.0, 30.0, 2.0), (day(1), "A", 1.0, 11.0, 7.0), (day(2), "", 0.0, 5.0, math.inf)],
    [],
    [(day(1), "B", 1.0, 20.0, 7.0), (day(2), "", -0.0, 5.0, math.inf), (day(3), "é", 1.0, -2.5, -1.0)],
]


def expected(spark, rows):
    clean = cleaning.clean_quotes(spark.createDataFrame(rows, QUOTE))
    means = clean.groupBy(ASSET).agg(F.count("*"), F.avg("PrixCloture")).collect()
    return multiset(means), {r[DATE]: r[VOLUME] for r in clean.groupBy(DATE).agg(F.max(VOLUME).alias(VOLUME)).collect()}


def check(spark, out, rows):
    means, tops = expected(spark, rows)
    assert multiset(read_mean_report(spark, out).collect()) == means
    leaders = read_leader_report(spark, out).collect()
    assert {r[DATE]: r[VOLUME] for r in leaders} == tops and len(leaders) == len(tops)
    assert all(tuple(r) in set(rows) for r in leaders)


@pytest.mark.parametrize("merge_every", [2, 96])
def test_each_run_equals_a_batch_run_so_far(spark, scratch, merge_every):
    out, rows = f"{scratch}/reports", []
    run = lambda: start_report_upkeep(
        spark, f"{scratch}/watched", out, f"{scratch}/checkpoint", batch_function=ReportUpkeep(out, merge_every)
    ).awaitTermination()
    for file in FILES:
        spark.createDataFrame(file, QUOTE).coalesce(1).write.mode("append").parquet(f"{scratch}/watched")
        run()
        rows += file
        check(spark, out, rows)
    written = read_mean_report(spark, out).inputFiles()
    run()
    assert read_mean_report(spark, out).inputFiles() == written


@pytest.mark.parametrize("fails_after", ["rows", "sums", "leaders"])
def test_replay_after_a_failure_adds_nothing(spark, scratch, monkeypatch, fails_after):
    out, rows = f"{scratch}/reports", []

    class Failing(ReportUpkeep):
        """Fails once in its second batch, after it has stored a part of its state."""

        failed = False

        def __call__(self, batch, batch_id):
            state = getattr(self, fails_after)
            if batch_id == 1 and not Failing.failed:
                write = state.write

                def stop(table, of_batch):
                    write(table, of_batch)
                    Failing.failed = True
                    raise RuntimeError("stopped on purpose")

                state.write = stop
                try:
                    super().__call__(batch, batch_id)
                finally:
                    state.write = write
            else:
                super().__call__(batch, batch_id)

    for file in FILES[:3]:
        spark.createDataFrame(file, QUOTE).coalesce(1).write.mode("append").parquet(f"{scratch}/watched")
        rows += file
        for _ in range(2):
            try:
                start_report_upkeep(spark, f"{scratch}/watched", out, f"{scratch}/checkpoint", batch_function=Failing(out)).awaitTermination()
                break
            except StreamingQueryException as failure:
                assert "stopped on purpose" in str(failure)
    assert Failing.failed
    check(spark, out, rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_files_match_reference_sql(spark, data_dir, scratch, scale):
    drops = f"{data_dir}/{scale}/file_drops.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE TABLE file_drops AS SELECT * FROM read_parquet('{drops}')")
    spark.read.parquet(drops).select(*QUOTE_COLUMNS).repartition(6).write.parquet(f"{scratch}/watched")
    start_report_upkeep(spark, f"{scratch}/watched", f"{scratch}/out", f"{scratch}/checkpoint", maxFilesPerTrigger="2").awaitTermination()
    assert multiset(read_mean_report(spark, f"{scratch}/out").collect(), 4) == multiset(con.execute(report_upkeep.REFRESHED_MEANS_SQL).fetchall(), 4)


def test_outputs_inside_the_watched_folder_are_refused(spark, scratch):
    with pytest.raises(ValueError, match="out must not lie inside"):
        start_report_upkeep(spark, scratch, f"{scratch}/reports", "/tmp/elsewhere")
