"""A quote dataset that follows corrections of the landing tree it was loaded from.

A ledger holds the size and modification time of each quote file, and the run that loaded it.
``refresh`` compares the tree with it, reads only new and changed files, and stores their rows
and then a new ledger. A row counts if the ledger names its run for its file, so readers go
from a file's old rows to its new ones at once, when the ledger is complete. Files that are gone
from the tree leave the dataset with the ledger. A run that fails before has changed nothing.

Rows that no longer count stay on disk.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.schemas import QUOTE, QUOTE_COLUMNS
from quoteflow.sources.landing import CSV_GLOB, SALES_FILE, file_location, quote_csv_files, refuse_hidden_files, relative_path
from quoteflow.sources.batch_state import BatchState


class LedgeredQuotes:
    """The quote dataset at ``dest``."""

    def __init__(self, dest: str):
        dest = dest.rstrip("/")
        self.rows = BatchState(f"{dest}/rows", T.StructType([*QUOTE, T.StructField("path", T.StringType())]))
        self.ledger = BatchState(f"{dest}/ledger", "path string, size bigint, modified timestamp, loaded_by int")

    def refresh(self, spark: SparkSession, root: str, exclude: str = SALES_FILE) -> int:
        """Take in what has changed below ``root``; return how many files were read."""
        refuse_hidden_files(spark, root)
        found = (
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", CSV_GLOB).load(root)
            .where(~F.col("path").endswith(f"/{exclude}"))
            .select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
        )
        known = self.ledger.latest(spark)
        known = known.select(F.col("path").alias("name"), F.col("size").alias("old_size"), F.col("modified").alias("old_modified"), "loaded_by")
        same = (F.col("size") == F.col("old_size")) & (F.col("modified") == F.col("old_modified"))
        files = found.withColumn("name", relative_path(F.col("path"), root)).join(known, "name", "left")
        files = files.withColumn("loaded_by", F.when(same, F.col("loaded_by"))).persist()
        try:
            changed = [row["path"] for row in files.where("loaded_by IS NULL").select("path").collect()]
            if not changed and files.count() == known.count():
                return 0
            run = max(self.ledger.batches(spark), default=0) + 1
            if changed:
                # Names are taken literally, not as patterns.
                literal = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in changed]
                rows = quote_csv_files(spark, literal)
                self.rows.write(rows.select(*QUOTE_COLUMNS, relative_path(file_location(), root).alias("path")), run)
            self.ledger.write(files.select(F.col("name").alias("path"), "size", "modified", F.coalesce("loaded_by", F.lit(run)).alias("loaded_by")), run)
            return len(changed)
        finally:
            files.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """All quote rows as the files hold them, with ``path``, their file below the landing root,
        and ``loaded_by``, the run that read them."""
        run = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=([0-9]+)/[^/]*$", 1).cast("int")
        rows = self.rows.read(spark, self.rows.batches(spark))
        rows = rows.withColumn("loaded_by", run if self.rows.batches(spark) else F.lit(0))
        return rows.join(self.ledger.latest(spark).select("path", "loaded_by"), ["path", "loaded_by"]).select(*QUOTE_COLUMNS, "path", "loaded_by")
