"""Training, evaluation and model storage jobs over the daily quote table.

Eligible rows have a finite volume and close; repeated rows count
separately. The split is seeded on row content (see ``model.split``), the
fit is MLlib least squares, and the metrics are one aggregation pass.
``train_evaluate`` writes the split once and reads it back, so fitting and
evaluating see exactly the written sides without recomputing the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.model.evaluate import metric_columns
from quoteflow.model.linear import LinearModel
from quoteflow.model.split import exact_split, threshold_split
from quoteflow.schemas import CLOSE, DATE, QUOTE_COLUMNS, VOLUME
from quoteflow.session import work_dir
from quoteflow.sources.tables import daily_quotes

SEED = 42
TEST_FRACTION = 0.2


def finite(name: str):
    """True where column ``name`` is neither null, NaN nor infinite."""
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def eligible_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quote rows usable for the model: finite volume and close."""
    return daily_quotes(spark, folder).select(*QUOTE_COLUMNS).where(finite(VOLUME) & finite(CLOSE))


def holdout_split(spark: SparkSession, folder: str, seed: int = SEED, test: float = TEST_FRACTION) -> DataFrame:
    """Every eligible row with ``is_test``, about ``test`` of them true."""
    return threshold_split(eligible_quotes(spark, folder), QUOTE_COLUMNS, test, seed)


def exact_holdout_split(spark: SparkSession, folder: str, seed: int = SEED, test: float = TEST_FRACTION) -> DataFrame:
    """Every eligible row with ``is_test``, exactly ``ceil(test * n)`` of them true."""
    return exact_split(eligible_quotes(spark, folder), QUOTE_COLUMNS, test, seed)


def fit_linear(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Least squares of close on volume over all eligible rows; the model is saved."""
    rows = eligible_quotes(spark, folder)
    model = LinearModel.fit(rows)
    model.save(spark, model_path or work_dir(spark, "fit_linear_model"))
    return rows.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(model.slope).alias("slope"), F.lit(model.intercept).alias("intercept"), "rows"
    )


def train_and_split(spark: SparkSession, folder: str, out: str | None = None,
                    seed: int = SEED, test: float = TEST_FRACTION) -> tuple[LinearModel, DataFrame, str]:
    """Write the split, fit on its train side, save the model; return (model, split, model path)."""
    out = out or work_dir(spark, "train_evaluate")
    split_path, model_path = f"{out}/split", f"{out}/model"
    threshold_split(eligible_quotes(spark, folder), QUOTE_COLUMNS, test, seed).write.mode("errorifexists").parquet(split_path)
    split = spark.read.parquet(split_path)
    model = LinearModel.fit(split.where(~F.col("is_test")))
    model.save(spark, model_path)
    return model, split, model_path


def train_evaluate(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split 80/20, fit on train, evaluate on test, save; one row of coefficients and metrics."""
    model, split, _ = train_and_split(spark, folder, out)
    return evaluation(model, split)


def evaluation(model: LinearModel, split: DataFrame) -> DataFrame:
    """One row: the model's coefficients, its metrics on the test rows, and the size of both sides."""
    is_test = F.col("is_test")
    return split.agg(
        *metric_columns(F.col(CLOSE), model.predict(), keep=is_test),
        F.count_if(~is_test).cast("bigint").alias("train_rows"),
        F.count_if(is_test).cast("bigint").alias("test_rows"),
    ).select(
        F.lit(model.slope).alias("slope"), F.lit(model.intercept).alias("intercept"),
        "mse", "r2", "train_rows", "test_rows",
    )


def predict_holdout(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Actual against predicted close for every test row of the split."""
    model, split, _ = train_and_split(spark, folder, out)
    return split.where(F.col("is_test")).select(VOLUME, CLOSE, model.predict().alias("prediction"))


def holdout_metrics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``mse`` and ``r2`` of the trained model on the test rows."""
    return predict_holdout(spark, folder, out).agg(*metric_columns(F.col(CLOSE), F.col("prediction")))


def model_roundtrip(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit, save, load in a separate session, and compare predictions over all eligible rows."""
    rows = eligible_quotes(spark, folder)
    original = LinearModel.fit(rows)
    path = model_path or work_dir(spark, "roundtrip_model")
    original.save(spark, path)
    other = spark.newSession()
    loaded = LinearModel.load(other, path)
    first = original.pipeline.transform(rows.select(VOLUME)).select(VOLUME, F.col("prediction").alias("_p0"))
    scored = loaded.pipeline.transform(first)
    return scored.agg(F.coalesce(F.max(F.abs(F.col("prediction") - F.col("_p0"))), F.lit(0.0)).alias("max_diff")).select(
        F.lit(loaded.slope).alias("slope"), F.lit(loaded.intercept).alias("intercept"), "max_diff"
    )


def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's closes predicted by a least-squares line through all earlier months.

    The quotes are read once, into the means, variances and covariance of every month.
    These give both the line through earlier months, by running sums over the few month
    rows, and its squared errors. Volumes count from the first month's mean, so that a mean
    far above the spread costs no digits and later months change no earlier result.
    """
    month = F.trunc(DATE, "month").alias("month")
    x, y = F.col(VOLUME), F.col(CLOSE)
    months = eligible_quotes(spark, folder).where(F.col(DATE).isNotNull()).groupBy(month).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"),
        F.var_pop(x).alias("xx"), F.covar_pop(x, y).alias("xy"), F.var_pop(y).alias("yy"),
        F.min(x).alias("low"), F.max(x).alias("high"),
    )
    in_order = Window.orderBy("month")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("x0", F.first("x").over(in_order)).withColumn("y0", F.first("y").over(in_order))
    months = months.withColumn("x", F.col("x") - F.col("x0")).withColumn("y", F.col("y") - F.col("y0"))
    total = lambda value: F.sum(F.col("n") * value).over(earlier)
    sums = months.select(
        "*", F.sum("n").over(earlier).alias("rows"),
        total(F.col("x")).alias("sx"), total(F.col("y")).alias("sy"),
        total(F.col("xx") + F.col("x") * F.col("x")).alias("sxx"),
        total(F.col("xy") + F.col("x") * F.col("y")).alias("sxy"),
        (F.min("low").over(earlier) == F.max("high").over(earlier)).alias("constant"),
    ).where(F.col("rows").isNotNull())
    slope = F.when(F.col("constant"), 0.0).otherwise(
        (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("rows")) / (F.col("sxx") - F.col("sx") * F.col("sx") / F.col("rows"))
    )
    fitted = sums.withColumn("slope", slope).withColumn("shifted", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("rows"))
    b, off = F.col("slope"), F.col("y") - F.col("shifted") - F.col("slope") * F.col("x")
    mse = F.greatest(F.col("yy") + b * b * F.col("xx") - 2 * b * F.col("xy"), F.lit(0.0)) + off * off
    r2 = F.when(F.col("yy") == 0, F.when(F.col("mse") == 0, 1.0).otherwise(0.0)).otherwise(1 - F.col("mse") / F.col("yy"))
    return fitted.withColumn("mse", mse).select(
        "month", F.col("rows").alias("train_rows"), F.col("n").alias("test_rows"), "slope",
        (F.col("shifted") + F.col("y0") - b * F.col("x0")).alias("intercept"), "mse", r2.alias("r2"),
    )


# Reference SQL (DuckDB dialect, over a view named daily_quotes): least
# squares of close on volume over the eligible rows.
FIT_LINEAR_SQL = """
SELECT coalesce(regr_slope(PrixCloture, Volume), 0.0) AS slope,
       coalesce(regr_intercept(PrixCloture, Volume), avg(PrixCloture)) AS intercept,
       CAST(count(*) AS BIGINT) AS rows
FROM daily_quotes
WHERE Volume IS NOT NULL AND NOT isnan(Volume) AND NOT isinf(Volume)
  AND PrixCloture IS NOT NULL AND NOT isnan(PrixCloture) AND NOT isinf(PrixCloture)
"""

MONTHLY_BACKTEST_SQL = """
WITH eligible AS (
  SELECT CAST(date_trunc('month', Date) AS DATE) AS month, Volume AS x, PrixCloture AS y
  FROM daily_quotes
  WHERE Date IS NOT NULL AND isfinite(Volume) AND isfinite(PrixCloture)
), fitted AS (
  SELECT m.month, count(*) AS train_rows, coalesce(regr_slope(y, x), 0) AS slope,
         coalesce(regr_intercept(y, x), avg(y)) AS intercept
  FROM (SELECT DISTINCT month FROM eligible) m JOIN eligible e ON e.month < m.month
  GROUP BY m.month
)
SELECT month, train_rows, count(*) AS test_rows, slope, intercept,
       avg((y - intercept - slope * x) ** 2) AS mse,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - intercept - slope * x) ** 2) / var_pop(y)
            WHEN avg((y - intercept - slope * x) ** 2) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM fitted JOIN eligible USING (month)
GROUP BY month, train_rows, slope, intercept
"""
