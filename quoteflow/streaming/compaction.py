"""Merging of the many small files that a stream leaves behind.

An always-on stream writes at least one file per micro-batch. ``compact`` merges those of a day
into few large ones, while the stream goes on and readers see every record exactly once:

* merged files are written beside the stream's output, where no reader looks yet;
* one small file, the catalog, then says which merged files stand for which of the stream's;
  it appears by a rename, so a reader finds either the old catalog or the new one;
* readers take the merged files of the newest catalog and those files of the stream that it
  doesn't replace. New output of the stream is therefore seen at once.

A merge that is killed before the rename has changed nothing, and the next one starts afresh. The
stream's own files are never touched, as its log names them; they stay on disk.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.sources import fs

TARGET_BYTES = 128 << 20


@dataclass
class Catalog:
    """Merged files, and the stream's files that they stand for."""

    version: int = 0
    merged: list[str] = field(default_factory=list)
    replaced: list[str] = field(default_factory=list)


class CompactedOutput:
    """The output of a Parquet file stream, partitioned by ``partition``, with its merged files."""

    def __init__(self, out: str, schema: T.StructType, partition: str):
        self.out, self.schema, self.partition = out.rstrip("/"), schema, partition
        self.merged = f"{self.out}-merged"

    def catalog(self, spark: SparkSession) -> Catalog:
        """The newest catalog; before the first merge, an empty one."""
        versions = [int(n) for n in fs.list_names(spark, f"{self.merged}/catalog") if n.isdigit()]
        return Catalog(**json.loads(fs.read_text(spark, f"{self.merged}/catalog/{max(versions)}"))) if versions else Catalog()

    def files(self, spark: SparkSession, catalog: Catalog | None = None) -> list[str]:
        """The files that hold each record once."""
        catalog = catalog or self.catalog(spark)
        written = spark.read.schema(self.schema).parquet(self.out).inputFiles() if fs.exists(spark, f"{self.out}/_spark_metadata") else []
        return catalog.merged + sorted(set(written) - set(catalog.replaced))

    def _read(self, spark: SparkSession, files: list[str], *more: Column) -> DataFrame:
        """Rows of some files, with more columns. Each folder's are read on their own, as paths give the partition."""
        roots = defaultdict(list)
        for path in files:
            roots[path.split(f"/{self.partition}=")[0]].append(path)
        tables = [
            spark.read.schema(self.schema).option("basePath", root).parquet(*paths).select(*self.schema.fieldNames(), *more)
            for root, paths in roots.items()
        ]
        return reduce(DataFrame.unionByName, tables) if tables else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every record that the stream has finished writing, once."""
        return self._read(spark, self.files(spark))

    def files_by_partition(self, spark: SparkSession, catalog: Catalog | None = None) -> dict[str, list[str]]:
        """The files that hold each record once, by partition folder such as ``day=2025-03-01``."""
        found = defaultdict(list)
        for path in self.files(spark, catalog):
            found[path.split("/")[-2]].append(path)
        return dict(found)

    def compact(self, spark: SparkSession, target_bytes: int = TARGET_BYTES) -> int:
        """Merge the files of every partition that can do with fewer of about ``target_bytes`` each.

        Returns the number of files merged. Run one merge at a time: of two, the later one fails."""
        catalog = self.catalog(spark)
        plan = {}
        for folder, files in self.files_by_partition(spark, catalog).items():
            parts = math.ceil(sum(fs.data_bytes(spark, path) for path in files) / target_bytes)
            if parts < len(files):
                plan[folder] = files, max(1, parts)
        if not plan:
            return 0
        small = [path for files, _ in plan.values() for path in files]
        # The part that a record goes to, within its partition's number of parts.
        folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
        parts = F.element_at(F.create_map(*(F.lit(x) for name, (_, n) in plan.items() for x in (name, n))), folder)
        base = f"{self.merged}/files-{uuid.uuid4().hex[:12]}"
        content = [n for n in self.schema.fieldNames() if n != self.partition]
        rows = self._read(spark, small, F.pmod(F.xxhash64(*content), parts).alias("_part"))
        total = sum(n for _, n in plan.values())
        rows.repartition(total, self.partition, "_part").drop("_part").write.partitionBy(self.partition).parquet(base)
        merged = spark.read.schema(self.schema).parquet(base).inputFiles()
        streamed = set(small) - set(catalog.merged)
        self._commit(spark, Catalog(catalog.version + 1, sorted(set(catalog.merged) - set(small)) + merged, sorted({*catalog.replaced, *streamed})))
        return len(small)

    def _commit(self, spark: SparkSession, catalog: Catalog) -> None:
        draft = f"{self.merged}/drafts/{uuid.uuid4().hex[:12]}"
        fs.write_text(spark, draft, json.dumps(vars(catalog)))
        path = f"{self.merged}/catalog/{catalog.version}"
        if fs.exists(spark, path) or not fs.rename(spark, draft, path):
            raise OSError(f"another merge has written {path}; run this one again")
