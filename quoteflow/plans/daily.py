"""Jobs over the stored daily quote table.

Each function takes a session and the folder holding ``daily_quotes.parquet``
and returns the report as a DataFrame. Jobs whose purpose includes writing
(the batch report, exports, the topic publisher) write under the shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.functions.messages import quote_message_json
from quoteflow.model.linear import LinearModel
from quoteflow.operators import cleaning, ranking, reports
from quoteflow.schemas import ASSET, CLOSE, DATE, QUOTE, QUOTE_COLUMNS, VOLUME
from quoteflow.session import work_dir
from quoteflow.sinks.files import csv_sink, parquet_sink, read_csv, single_file_export
from quoteflow.sources.tables import daily_quotes
from quoteflow.sources.topics import Topic


def _quotes(spark: SparkSession, folder: str) -> DataFrame:
    return daily_quotes(spark, folder).select(*QUOTE_COLUMNS)


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily quote rows with exact repeats removed."""
    return cleaning.dedupe_rows(_quotes(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Daily quote rows without any null or NaN; repeats kept."""
    return cleaning.drop_incomplete(_quotes(spark, folder))


def clean_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The input of both batch reports: distinct, complete quote rows."""
    return cleaning.clean_quotes(_quotes(spark, folder))


def volume_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean row numbered within its day by descending volume (``rang``)."""
    return ranking.numbered_within(clean_quotes(spark, folder))


def daily_top3_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The three top-volume clean rows of each day, with their rank."""
    return ranking.daily_top_k(clean_quotes(spark, folder), 3)


def daily_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The whole top-volume clean row of each day, one per day.

    Exact repeats cannot change which row leads, so only incomplete rows are
    dropped before the ranking; the de-duplication shuffle is not needed.
    """
    return ranking.daily_leader(drop_incomplete(spark, folder)).select(*QUOTE_COLUMNS)


def daily_leader_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The daily leaders written as Parquet (replacing the folder) and read back."""
    out = out or work_dir(spark, "daily_leaders")
    parquet_sink(daily_leaders(spark, folder), out)
    return spark.read.parquet(out)


def mean_close_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean close per asset over clean rows."""
    return reports.mean_close(clean_quotes(spark, folder))


def preview_mean_close(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` mean-close rows by asset name (UTF-8 byte order)."""
    return ranking.preview(mean_close_report(spark, folder), n, [ASSET])


def preview_daily_leaders(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The daily leaders of the ``n`` earliest days, in date order."""
    return ranking.preview(daily_leaders(spark, folder), n, [DATE])


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset: rows in, distinct rows, repeats, incomplete and kept rows."""
    return cleaning.cleaning_report(_quotes(spark, folder))


def leader_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset, the number of days on which it traded the day's top volume (ties all lead).

    Days are counted once per asset, so exact repeats cannot change the
    counts and the de-duplication shuffle is not needed.
    """
    return ranking.leader_day_counts(drop_incomplete(spark, folder))


def write_reports(quotes: DataFrame, means_path: str, leaders_path: str) -> tuple[DataFrame, DataFrame]:
    """Clean ``quotes`` and write both batch reports; return them read back.

    The mean needs the de-duplicated rows; the leaders only the complete
    ones, since exact repeats cannot change which row leads a day. Each
    report is its own job without a sort of the whole input.
    """
    csv_sink(reports.mean_close(cleaning.clean_quotes(quotes)), means_path)
    parquet_sink(ranking.daily_leader(cleaning.drop_incomplete(quotes)).select(*QUOTE_COLUMNS), leaders_path)
    spark = quotes.sparkSession
    means = read_csv(spark, means_path, "Cryptomonnaie string, PrixCloture_Moyen double", header=True)
    leaders = spark.read.parquet(leaders_path)
    return means, leaders


def batch_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the daily quotes, write the mean-close CSV and the leaders Parquet; return the means."""
    out = out or work_dir(spark, "batch_report")
    means, _ = write_reports(_quotes(spark, folder), f"{out}/avg_cloture", f"{out}/vol_max")
    return means


def one_file_quote_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean quotes exported as one headerless CSV part file, read back."""
    out = out or work_dir(spark, "one_file_export")
    single_file_export(clean_quotes(spark, folder), out, files=1)
    return read_csv(spark, out, QUOTE)


def publish_quotes_json(spark: SparkSession, folder: str, topic: Topic | None = None) -> DataFrame:
    """Every daily quote row as one unkeyed JSON message on the quote topic; returns the values."""
    quotes = _quotes(spark, folder)
    values = quotes.select(quote_message_json(quotes).alias("value"))
    if topic is None:
        topic = Topic("send-crypto", format="parquet", path=work_dir(spark, "send-crypto"))
    topic.publish(values)
    return topic.read(spark).select(F.col("value").cast("string").alias("value"))


def score_quotes(spark: SparkSession, folder: str, model: LinearModel | None = None) -> DataFrame:
    """Stored quote rows with a finite volume, plus the predicted close."""
    model = model or LinearModel.recipe()
    quotes = _quotes(spark, folder)
    finite = F.col(VOLUME).isNotNull() & ~F.isnan(VOLUME) & (F.abs(F.col(VOLUME)) != float("inf"))
    return model.score(quotes.where(finite))


def price_volatility(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Per asset and day: mean close, return since the asset's last day, and over the last
    ``days`` calendar days the mean close and the sample deviation of the returns.

    Clean rows are first averaged to one row per asset and day, so a window holds an
    asset's days, never its rows. The return is null on the first day and after a close of 0.
    """
    closes = clean_quotes(spark, folder).groupBy(ASSET, DATE).agg(F.avg(CLOSE).alias(CLOSE))
    by_day = Window.partitionBy(ASSET).orderBy(F.unix_date(DATE))
    period = by_day.rangeBetween(1 - days, Window.currentRow)
    returns = closes.withColumn("daily_return", F.try_divide(CLOSE, F.lag(CLOSE).over(by_day)) - 1)
    return returns.select(
        ASSET, DATE, CLOSE, "daily_return",
        F.avg(CLOSE).over(period).alias(f"mean_{days}"),
        F.stddev_samp("daily_return").over(period).alias(f"volatility_{days}"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over a view named daily_quotes) stating what
# the jobs above return. Ties on volume are broken as the jobs break them:
# asset, open, close ascending.

COMPLETE_QUOTES_SQL = """
SELECT Date, Cryptomonnaie, PrixOuverture, PrixCloture, Volume
FROM daily_quotes
WHERE Date IS NOT NULL AND Cryptomonnaie IS NOT NULL
  AND PrixOuverture IS NOT NULL AND NOT isnan(PrixOuverture)
  AND PrixCloture IS NOT NULL AND NOT isnan(PrixCloture)
  AND Volume IS NOT NULL AND NOT isnan(Volume)
"""

DISTINCT_QUOTES_SQL = """
SELECT DISTINCT Date, Cryptomonnaie, PrixOuverture, PrixCloture, Volume FROM daily_quotes
"""

CLEAN_QUOTES_SQL = f"SELECT DISTINCT * FROM ({COMPLETE_QUOTES_SQL}) q"

VOLUME_RANK_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY Date
          ORDER BY Volume DESC, Cryptomonnaie, PrixOuverture, PrixCloture) AS INTEGER) AS rang
FROM ({CLEAN_QUOTES_SQL}) c
"""

DAILY_TOP3_SQL = f"SELECT * FROM ({VOLUME_RANK_SQL}) r WHERE rang <= 3"

DAILY_LEADERS_SQL = f"""
SELECT Date, Cryptomonnaie, PrixOuverture, PrixCloture, Volume FROM ({VOLUME_RANK_SQL}) r WHERE rang = 1
"""

MEAN_CLOSE_SQL = f"""
SELECT Cryptomonnaie, avg(PrixCloture) AS PrixCloture_Moyen FROM ({CLEAN_QUOTES_SQL}) c GROUP BY Cryptomonnaie
"""

PREVIEW_MEAN_CLOSE_SQL = f"SELECT * FROM ({MEAN_CLOSE_SQL}) m ORDER BY Cryptomonnaie LIMIT 20"

PREVIEW_DAILY_LEADERS_SQL = f"SELECT * FROM ({DAILY_LEADERS_SQL}) l ORDER BY Date LIMIT 20"

CLEANING_REPORT_SQL = """
WITH per_row AS (
  SELECT Cryptomonnaie, count(*) AS copies,
         (Date IS NULL OR Cryptomonnaie IS NULL
          OR PrixOuverture IS NULL OR isnan(PrixOuverture)
          OR PrixCloture IS NULL OR isnan(PrixCloture)
          OR Volume IS NULL OR isnan(Volume)) AS incomplete
  FROM daily_quotes
  GROUP BY Date, Cryptomonnaie, PrixOuverture, PrixCloture, Volume
)
SELECT Cryptomonnaie,
       CAST(sum(copies) AS BIGINT) AS rows_in,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeats,
       CAST(count(*) FILTER (WHERE incomplete) AS BIGINT) AS incomplete,
       CAST(count(*) FILTER (WHERE NOT incomplete) AS BIGINT) AS kept
FROM per_row GROUP BY Cryptomonnaie
"""

LEADER_DAY_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_QUOTES_SQL}),
     tops AS (SELECT Date, max(Volume) AS Volume FROM clean GROUP BY Date)
SELECT c.Cryptomonnaie, CAST(count(DISTINCT c.Date) AS BIGINT) AS lead_days
FROM clean c JOIN tops t ON c.Date = t.Date AND c.Volume = t.Volume
GROUP BY c.Cryptomonnaie
"""

SCORE_QUOTES_SQL = """
SELECT Date, Cryptomonnaie, PrixOuverture, PrixCloture, Volume, 50 + 0.05 * Volume AS Predicted_PrixCloture
FROM daily_quotes
WHERE Volume IS NOT NULL AND NOT isnan(Volume) AND NOT isinf(Volume)
"""

PRICE_VOLATILITY_SQL = f"""
WITH closes AS (
  SELECT Cryptomonnaie, Date, avg(PrixCloture) AS PrixCloture FROM ({CLEAN_QUOTES_SQL}) c GROUP BY Cryptomonnaie, Date
), returns AS (
  SELECT *, PrixCloture / nullif(lag(PrixCloture) OVER (PARTITION BY Cryptomonnaie ORDER BY Date), 0) - 1 AS daily_return
  FROM closes
)
SELECT *, avg(PrixCloture) OVER month AS mean_30, stddev_samp(daily_return) OVER month AS volatility_30
FROM returns
WINDOW month AS (PARTITION BY Cryptomonnaie ORDER BY Date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""
