"""Cleaning, ranking and the two reports on small hand-checked inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import cleaning, ranking, reports
from quoteflow.plans.daily import write_reports
from quoteflow.schemas import QUOTE
from quoteflow.session import with_settings
from quoteflow.sinks import files

NAN = float("nan")
D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)

# Nine rows with an exact repeat, a null open, a NaN close, and a day whose
# top volume is tied between two assets.
ROWS = [
    (D1, "AAA", 9.0, 10.0, 100.0),
    (D1, "AAA", 9.0, 10.0, 100.0),
    (D1, "BBB", 19.0, 20.0, 300.0),
    (D2, "BBB", 20.0, 40.0, 500.0),
    (D2, "AAA", 10.0, 30.0, 500.0),
    (D2, "CCC", None, 50.0, 900.0),
    (D3, "AAA", 30.0, NAN, 700.0),
    (D3, "BBB", 40.0, 60.0, 200.0),
    (D3, "BBB", 40.0, 80.0, 250.0),
]


def quotes(spark, rows=ROWS):
    return spark.createDataFrame(rows, QUOTE)


def test_cleaning_counts(spark):
    df = quotes(spark)
    assert cleaning.dedupe_rows(df).count() == 8
    assert cleaning.drop_incomplete(df).count() == 7
    assert cleaning.clean_quotes(df).count() == 6


def test_cleaning_is_idempotent_and_order_free(spark):
    df = quotes(spark)
    once = cleaning.clean_quotes(df)
    twice = cleaning.clean_quotes(once)
    other_order = cleaning.drop_incomplete(cleaning.dedupe_rows(df.repartition(5)))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(other_order.collect())


def test_blank_strings_negatives_and_infinities_stay(spark):
    rows = [(D1, "", 1.0, 2.0, -3.0), (D1, " x ", 1.0, 2.0, float("inf")), (D1, None, 1.0, 2.0, 3.0)]
    kept = cleaning.clean_quotes(quotes(spark, rows)).collect()
    assert sorted(r.Cryptomonnaie for r in kept) == ["", " x "]


def test_nan_equals_nan_when_deduplicating(spark):
    rows = [(D1, "A", NAN, 1.0, 2.0), (D1, "A", NAN, 1.0, 2.0), (None, "A", 1.0, 1.0, 2.0), (None, "A", 1.0, 1.0, 2.0)]
    assert cleaning.dedupe_rows(quotes(spark, rows)).count() == 2


def test_mean_close_and_leaders(spark):
    clean = cleaning.clean_quotes(quotes(spark))
    means = {r.Cryptomonnaie: r.PrixCloture_Moyen for r in reports.mean_close(clean).collect()}
    assert means == {"AAA": 20.0, "BBB": 50.0}
    leaders = {r.Date: (r.Cryptomonnaie, r.Volume) for r in ranking.daily_leader(clean).collect()}
    assert leaders == {D1: ("BBB", 300.0), D2: ("AAA", 500.0), D3: ("BBB", 250.0)}


def test_written_reports_match_the_operators(spark, scratch):
    clean = cleaning.clean_quotes(quotes(spark))
    means, leaders = write_reports(quotes(spark), f"{scratch}/means", f"{scratch}/leaders")
    assert sorted(means.collect()) == sorted(reports.mean_close(clean).collect())
    assert sorted(leaders.collect()) == sorted(ranking.daily_leader(clean).collect())


def test_positive_infinity_leads_its_day(spark):
    rows = [(D1, "A", 1.0, 1.0, 10.0), (D1, "B", 1.0, 1.0, float("inf")), (D1, "C", 1.0, 1.0, -float("inf"))]
    (leader,) = ranking.daily_leader(quotes(spark, rows)).collect()
    assert leader.Cryptomonnaie == "B"


def test_numbered_within_matches_row_number_on_a_hot_day(spark):
    # One day holds most rows, so the range sort splits it over partitions.
    rows = [(D1, f"A{i:04d}", float(i), float(i), float(i % 97)) for i in range(3000)]
    rows += [(D2, f"B{i}", 1.0, 1.0, float(i)) for i in range(10)]
    df = quotes(spark, rows).repartition(7)
    got = ranking.numbered_within(df)
    from pyspark.sql import Window

    w = Window.partitionBy("Date").orderBy(F.col("Volume").desc(), "Cryptomonnaie", "PrixOuverture", "PrixCloture")
    expected = df.withColumn("rang", F.row_number().over(w))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_top_k_keeps_k_rows_per_day_with_ranks(spark):
    clean = cleaning.clean_quotes(quotes(spark))
    top = ranking.daily_top_k(clean, 1).collect()
    assert sorted((r.Date, r.rang) for r in top) == [(D1, 1), (D2, 1), (D3, 1)]


def test_leader_day_counts_counts_every_tied_row(spark):
    clean = cleaning.clean_quotes(quotes(spark))
    counts = {r.Cryptomonnaie: r.lead_days for r in ranking.leader_day_counts(clean).collect()}
    assert counts == {"AAA": 1, "BBB": 3}


def test_cleaning_report(spark):
    report = {r.Cryptomonnaie: r for r in cleaning.cleaning_report(quotes(spark)).collect()}
    aaa = report["AAA"]
    assert (aaa.rows_in, aaa.distinct_rows, aaa.repeats, aaa.incomplete, aaa.kept) == (4, 3, 1, 1, 2)
    assert report["CCC"].kept == 0


@pytest.mark.parametrize("breaks", ["", "\n", "\r", "\r\n"])
def test_exported_file_is_read_by_many_tasks_unless_cells_break_lines(spark, scratch, breaks):
    # Made-up names with characters that CSV has to quote or escape.
    names = ["a,b", 'say "x"', "back\\slash", 'end\\', '\\"', " padded ", "", f"two{breaks}lines"]
    rows = [(dt.date(2025, 1, 1) + dt.timedelta(days=n % 700), names[n % len(names)], 1.0, n / 7, float(n)) for n in range(4000)]
    files.single_file_export(spark.createDataFrame(rows, QUOTE), f"{scratch}/one")
    own = with_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"})
    back = files.read_csv(own, f"{scratch}/one", QUOTE)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    assert (back.rdd.getNumPartitions() > 1) == (not breaks)
