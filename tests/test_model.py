"""Split, fit, metrics and model storage."""

import math

import pytest
from pyspark.sql import functions as F

from quoteflow.model.evaluate import holdout_metrics
from quoteflow.model.linear import LinearModel
from quoteflow.model.split import exact_split, threshold_split


def pairs(spark, rows, names=("Volume", "PrixCloture")):
    return spark.createDataFrame(rows, f"{names[0]} double, {names[1]} double")


def test_fit_recovers_exact_line(spark):
    model = LinearModel.fit(pairs(spark, [(0.0, 50.0), (200.0, 60.0), (400.0, 70.0), (1000.0, 100.0)]))
    assert model.slope == pytest.approx(0.05) and model.intercept == pytest.approx(50.0)


def test_constant_feature_gives_zero_slope_and_mean(spark):
    model = LinearModel.fit(pairs(spark, [(2.0, 1.0), (2.0, 3.0)]))
    assert model.slope == pytest.approx(0.0) and model.intercept == pytest.approx(2.0)


def test_metrics_are_not_the_squared_correlation(spark):
    df = pairs(spark, [(12.0, 11.0), (12.0, 13.0), (18.0, 15.0)], ("PrixCloture", "prediction"))
    row = holdout_metrics(df).first()
    assert row.mse == pytest.approx(3.666667, abs=1e-6) and row.r2 == pytest.approx(0.541667, abs=1e-6)


@pytest.mark.parametrize("predictions,expected", [([5.0, 5.0], 1.0), ([5.0, 6.0], 0.0)])
def test_r2_with_constant_actuals(spark, predictions, expected):
    df = pairs(spark, [(5.0, p) for p in predictions], ("PrixCloture", "prediction"))
    assert holdout_metrics(df).first().r2 == expected


def test_recipe_data_tends_to_recipe_coefficients(spark):
    # Made-up training data from the recipe: volume uniform on [0, 1000), close = 50 + 0.05 v + N(0, 10).
    df = spark.range(200_000).select(
        (F.rand(7) * 1000).alias("Volume")
    ).withColumn("PrixCloture", 50 + 0.05 * F.col("Volume") + F.randn(8) * 10)
    model = LinearModel.fit(df)
    assert model.slope == pytest.approx(0.05, abs=0.002) and model.intercept == pytest.approx(50, abs=1.0)


def test_save_and_load_predict_alike(spark, scratch):
    df = pairs(spark, [(0.0, 50.0), (200.0, 61.0), (400.0, 69.0)])
    model = LinearModel.fit(df)
    model.save(spark, f"{scratch}/m")
    loaded = LinearModel.load(spark.newSession(), f"{scratch}/m")
    assert (loaded.slope, loaded.intercept) == (model.slope, model.intercept)
    a = model.score(df).select("Predicted_PrixCloture").collect()
    b = loaded.score(df).select("Predicted_PrixCloture").collect()
    assert a == b


def rows_for_split(spark, n, hot_copies=0):
    base = spark.range(n).select(F.col("id").cast("double").alias("Volume"), (F.col("id") % 13).cast("double").alias("PrixCloture"))
    if hot_copies:
        hot = spark.range(hot_copies).select(F.lit(-1.0).alias("Volume"), F.lit(-1.0).alias("PrixCloture"))
        base = base.unionByName(hot)
    return base


def test_threshold_split_is_stable_and_independent_of_partitioning(spark):
    df = rows_for_split(spark, 20_000)
    a = threshold_split(df).where("is_test").select("Volume").collect()
    b = threshold_split(df.repartition(11)).where("is_test").select("Volume").collect()
    c = threshold_split(df, seed=7).where("is_test").select("Volume").collect()
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert abs(len(a) / 20_000 - 0.2) < 0.01


@pytest.mark.parametrize("n,hot", [(1, 0), (9, 0), (10_007, 0), (5_000, 4_000)])
def test_exact_split_takes_exactly_the_ceiling(spark, n, hot):
    df = rows_for_split(spark, n, hot)
    split = exact_split(df)
    total = n + hot
    assert split.count() == total
    assert split.where("is_test").count() == math.ceil(0.2 * total)
    again = exact_split(df.repartition(5))
    assert sorted(split.collect()) == sorted(again.collect())
