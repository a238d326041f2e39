"""Both batch reports, kept current as quote files land.

Cleaning removes rows that repeat another one in every column, also one that came in an
earlier file. So three things are kept between runs: the distinct clean rows, the row count and
the sum of closes of each asset, and the top row of each day. A micro-batch

1. compares its clean rows with the kept rows of the same quote days, and keeps the new ones;
2. adds these to the counts and sums, and lets them compete with the top rows;
3. replaces both reports.

Its work follows the size of the new files and of the days that they touch, not that of the
history. Every ``MERGE_EVERY`` batches, the kept rows of the batches since are written again
as one folder, sorted by day, so that the number of files stays low. Folders that are no longer
read stay on disk.

The result doesn't depend on how the files are spread over runs, on restarts or on replays,
but for the last digits of a mean, as sums of doubles follow the order of their terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.operators.cleaning import clean_quotes
from quoteflow.operators.ranking import daily_top_k
from quoteflow.schemas import ASSET, CLOSE, DATE, MEAN_CLOSE, QUOTE, QUOTE_COLUMNS
from quoteflow.session import run_together
from quoteflow.sinks.files import csv_sink, parquet_sink, read_csv
from quoteflow.sources import fs
from quoteflow.sources.batch_state import BatchState

MERGE_EVERY = 96
MEAN_REPORT = f"{ASSET} string, clean_rows bigint, {MEAN_CLOSE} double"


class ReportUpkeep:
    """The per-batch function of the upkeep (pass it to ``foreachBatch``)."""

    def __init__(self, out: str, merge_every: int = MERGE_EVERY):
        self.out = out.rstrip("/")
        self.merge_every = merge_every
        self.rows = BatchState(f"{self.out}/state/rows", QUOTE)
        self.sums = BatchState(f"{self.out}/state/sums", f"{ASSET} string, clean_rows bigint, total double")
        self.leaders = BatchState(f"{self.out}/state/leaders", QUOTE)

    def _merges(self, batch_id: int) -> bool:
        return batch_id > 0 and batch_id % self.merge_every == 0

    def _known_rows(self, spark: SparkSession, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """All rows kept by earlier batches, and those of them that no merge has taken in yet."""
        kept = self.rows.batches(spark, batch_id)
        merged = [b for b in kept if self._merges(b)]
        since = [b for b in kept if not merged or b > merged[-1]]
        return self.rows.read(spark, merged + since), self.rows.read(spark, since)

    def _new_rows(self, batch: DataFrame, batch_id: int, days: list) -> DataFrame:
        """The batch's clean rows that no earlier batch had, stored."""
        spark = batch.sparkSession
        known, since = self._known_rows(spark, batch_id)
        # Kept files hold few days each, so this filter skips most of them.
        new = clean_quotes(batch.select(*QUOTE_COLUMNS)).join(known.where(F.col(DATE).isin(days)), QUOTE_COLUMNS, "left_anti")
        if not self._merges(batch_id):
            return self.rows.write(new, batch_id)
        marked = new.withColumn("_new", F.lit(True)).unionByName(since.withColumn("_new", F.lit(False)))
        stored = marked.repartitionByRange(F.col(DATE)).sortWithinPartitions(DATE)
        stored.write.mode("overwrite").parquet(self.rows.folder(batch_id))
        return spark.read.parquet(self.rows.folder(batch_id)).where("_new").drop("_new")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        days = [row[0] for row in batch.select(DATE).distinct().collect()]
        if not days:
            return
        new = self._new_rows(batch, batch_id, days)
        run_together(batch.sparkSession, lambda: self._replace_means(new, batch_id), lambda: self._replace_leaders(new, batch_id))

    def _replace_means(self, new: DataFrame, batch_id: int) -> None:
        spark = new.sparkSession
        added = new.groupBy(ASSET).agg(F.count(F.lit(1)).alias("clean_rows"), F.sum(CLOSE).alias("total"))
        sums = self.sums.before(spark, batch_id).unionByName(added).groupBy(ASSET).agg(
            F.sum("clean_rows").alias("clean_rows"), F.sum("total").alias("total")
        )
        sums = self.sums.write(sums, batch_id)
        mean = (F.col("total") / F.col("clean_rows")).alias(MEAN_CLOSE)
        csv_sink(sums.select(ASSET, "clean_rows", mean), f"{self.out}/avg_cloture")

    def _replace_leaders(self, new: DataFrame, batch_id: int) -> None:
        competing = self.leaders.before(new.sparkSession, batch_id).unionByName(new)
        leaders = self.leaders.write(daily_top_k(competing, 1).select(*QUOTE_COLUMNS), batch_id)
        parquet_sink(leaders, f"{self.out}/vol_max")


def start_report_upkeep(spark: SparkSession, watched: str, out: str, checkpoint: str, every: str | None = None,
                        fmt: str = "parquet", batch_function=None, **source_options: str) -> StreamingQuery:
    """Start the upkeep of both reports under ``out``: ``avg_cloture`` (CSV) and ``vol_max`` (Parquet).

    Without ``every`` it takes in the files that have landed since the last run and stops, to be
    scheduled every 15 minutes; with it, the query stays up and fires on that period. The files
    taken in are remembered in ``checkpoint``. A run that finds no new file changes nothing.
    """
    fs.ensure_folder(spark, watched)
    fs.require_outside(spark, watched, out=out, checkpoint=checkpoint)
    files = spark.readStream.schema(QUOTE).format(fmt).options(**source_options).load(watched)
    writer = files.writeStream.foreachBatch(batch_function or ReportUpkeep(out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def read_mean_report(spark: SparkSession, out: str) -> DataFrame:
    """The mean report as the last run left it: clean rows and mean close per asset."""
    return read_csv(spark, f"{out.rstrip('/')}/avg_cloture", MEAN_REPORT, header=True)


def read_leader_report(spark: SparkSession, out: str) -> DataFrame:
    """The top-volume row of each day as the last run left it."""
    return spark.read.schema(QUOTE).parquet(f"{out.rstrip('/')}/vol_max")


# Reference SQL (DuckDB dialect, over a view named file_drops): the mean report over all files.
REFRESHED_MEANS_SQL = """
SELECT Cryptomonnaie, count(*) AS clean_rows, avg(PrixCloture) AS PrixCloture_Moyen
FROM (SELECT DISTINCT Date, Cryptomonnaie, PrixOuverture, PrixCloture, Volume FROM file_drops)
WHERE Date IS NOT NULL AND Cryptomonnaie IS NOT NULL AND PrixOuverture IS NOT NULL AND PrixCloture IS NOT NULL
  AND Volume IS NOT NULL AND NOT isnan(PrixOuverture) AND NOT isnan(PrixCloture) AND NOT isnan(Volume)
GROUP BY Cryptomonnaie
"""
