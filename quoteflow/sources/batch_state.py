"""State that micro-batches fold into, with one stored version per batch.

A micro-batch is delivered at least once: after a failure it runs again with the same id. Each
batch therefore starts from the version of the last batch before it and writes a version of
its own, which replaces what a failed attempt has left. Folding a batch in twice gives the
same state as folding it in once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quoteflow.sources import fs


class BatchState:
    """Versions of a table under ``path``, each in a folder named after its batch."""

    def __init__(self, path: str, schema: T.StructType | str):
        self.path = path.rstrip("/")
        self.schema = schema

    def folder(self, batch_id: int) -> str:
        """The folder of a batch's version."""
        return f"{self.path}/batch={batch_id}"

    def batches(self, spark: SparkSession, before: int | None = None) -> list[int]:
        """The batches that have a version, in order; only those before ``before`` if given."""
        names = (n.removeprefix("batch=") for n in fs.list_names(spark, self.path) if n.startswith("batch="))
        return sorted(b for b in map(int, names) if before is None or b < before)

    def read(self, spark: SparkSession, batches: list[int]) -> DataFrame:
        """The rows of some versions together; without any, an empty table."""
        if not batches:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*map(self.folder, batches))

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state that a batch starts from. All batches before it have finished."""
        return self.read(spark, self.batches(spark, batch_id)[-1:])

    def latest(self, spark: SparkSession) -> DataFrame:
        """The newest finished version, for readers beside the stream."""
        finished = (b for b in reversed(self.batches(spark)) if fs.exists(spark, f"{self.folder(b)}/_SUCCESS"))
        return self.read(spark, [b for b in [next(finished, None)] if b is not None])

    def write(self, table: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's version, replacing that of an earlier attempt, and return it as stored."""
        table.write.mode("overwrite").parquet(self.folder(batch_id))
        return self.read(table.sparkSession, [batch_id])
