"""Incremental export of files landing in a watched folder.

The export reads each new file of a watched folder once (a file stream
with a declared schema), tags every row with ``file_name``, the full
location of its file, and writes each micro-batch as headerless CSV with
one part file:

* a batch with no rows writes nothing and creates nothing;
* the first batch to find the target without data bytes goes to the
  target (created if absent);
* any later batch, finding the target holding data, goes to its own
  folder ``<overflow_dir>/batch_<id>.csv``.

``foreachBatch`` delivers a batch at least once: a batch that fails after
writing some rows is replayed with the same id after a restart. The route
of every batch is therefore recorded in a route log before anything is
written, and a replay reuses it; each destination belongs to exactly one
batch and is written in overwrite mode, so a replay replaces the rows of
the failed attempt instead of adding to them: each attempt is written to
a folder of its own and its part file is then moved into the destination
under a name fixed by the batch id. Seen files are kept in the
query's checkpoint, which must not lie inside the watched folder.

With ``every=None`` each start drains the files that arrived since the last
run and stops (``availableNow``), the shape of a run scheduled every 15
minutes; with ``every="15 minutes"`` the query stays up and fires on that
period itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quoteflow.schemas import FILE_NAME, QUOTE
from quoteflow.sinks.files import CSV_EXACT, read_csv
from quoteflow.sources import fs
from quoteflow.sources.landing import file_location

TARGET = "target"


def overflow_name(batch_id: int) -> str:
    """The overflow folder name of batch ``batch_id``."""
    return f"batch_{batch_id}.csv"


def with_lineage(df: DataFrame) -> DataFrame:
    """``df`` with ``file_name``, the full location of the file each row was read from."""
    return df.withColumn(FILE_NAME, file_location())


def write_csv_part(df: DataFrame, path: str, parts: int = 1) -> None:
    """Write ``df`` as headerless CSV into a new folder ``path``, in ``parts`` part files.

    The batch is read in parallel and then repartitioned, rather than
    coalesced, which would read it all in ``parts`` tasks.
    """
    df.repartition(parts).write.mode("errorifexists").options(**CSV_EXACT).option("header", "false").csv(path)


def part_prefix(batch_id: int) -> str:
    """The name prefix of the part files a batch places in its destination."""
    return f"part-b{batch_id:06d}-"


class RoutedCsvExport:
    """The per-batch function of the export (pass it to ``foreachBatch``)."""

    def __init__(self, target: str, overflow_dir: str | None, route_log: str, parts: int = 1):
        self.target = target.rstrip("/")
        self.overflow_dir = overflow_dir.rstrip("/") if overflow_dir else None
        self.route_log = route_log.rstrip("/")
        self.parts = parts

    def route_path(self, batch_id: int) -> str:
        """Where the route of ``batch_id`` is recorded."""
        return f"{self.route_log}/batch_{batch_id}"

    def destination_path(self, route: str) -> str:
        """The folder a route writes into."""
        return self.target if route == TARGET else f"{self.overflow_dir}/{route}"

    def choose_route(self, spark: SparkSession, batch_id: int) -> str:
        """The recorded route of ``batch_id``, or a new one, recorded before any write."""
        recorded = fs.read_text(spark, self.route_path(batch_id))
        if recorded:
            return recorded.strip()
        if self.overflow_dir is None or fs.data_bytes(spark, self.target) == 0:
            route = TARGET
        else:
            route = overflow_name(batch_id)
        fs.write_text(spark, self.route_path(batch_id), route)
        return route

    def write(self, batch: DataFrame, route: str, batch_id: int) -> None:
        """Place the batch's part file in its destination, replacing an earlier attempt's parts.

        The batch is written to a new attempt folder beside the route log,
        then its part files are moved into the destination under names
        derived from the batch id. Only files carrying this batch's prefix
        are ever replaced; other contents of the destination stay.
        """
        spark = batch.sparkSession
        attempt = f"{self.route_log}/attempts/batch_{batch_id}-{uuid.uuid4().hex[:12]}"
        write_csv_part(batch, attempt, self.parts)
        destination = self.destination_path(route)
        prefix = part_prefix(batch_id)
        fs.remove_files_with_prefix(spark, destination, prefix)
        parts = sorted(p for p in fs.list_files(spark, attempt) if p.rsplit("/", 1)[-1].startswith("part-"))
        for k, part in enumerate(parts):
            if not fs.rename(spark, part, f"{destination}/{prefix}{k:05d}.csv"):
                raise OSError(f"could not move {part} to {destination}; the batch has to run again")
        fs.remove_folder(spark, attempt)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        route = self.choose_route(batch.sparkSession, batch_id)
        self.write(batch, route, batch_id)


def export_stream(spark: SparkSession, watched: str, schema: T.StructType = QUOTE, fmt: str = "parquet",
                  **source_options: str) -> DataFrame:
    """The rows of files arriving in ``watched``, each tagged with its file's location."""
    return with_lineage(spark.readStream.schema(schema).format(fmt).options(**source_options).load(watched))


def start_file_export(spark: SparkSession, watched: str, target: str, overflow_dir: str | None,
                      checkpoint: str, schema: T.StructType = QUOTE, fmt: str = "parquet",
                      every: str | None = None, route_log: str | None = None,
                      batch_function=None, parts: int = 1, **source_options: str) -> StreamingQuery:
    """Start the export; without ``every`` it drains the new files and stops.

    Each batch is written in ``parts`` part files. Options of the file source,
    such as ``maxFilesPerTrigger``, bound a batch. Each run lists the whole
    watched folder; where many files land, ``cleanSource="archive"`` with a
    ``sourceArchiveDir`` moves those already read out of it. A watched folder
    that does not exist yet is created, so the export can be scheduled before
    the first file lands.
    """
    fs.ensure_folder(spark, watched)
    fs.require_outside(spark, watched, target=target, overflow_dir=overflow_dir, checkpoint=checkpoint)
    export = batch_function or RoutedCsvExport(target, overflow_dir, route_log or f"{checkpoint.rstrip('/')}-routes", parts)
    writer = (
        export_stream(spark, watched, schema, fmt, **source_options).writeStream
        .foreachBatch(export).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def read_export(spark: SparkSession, target: str, overflow_dir: str | None, schema: T.StructType = QUOTE) -> DataFrame:
    """Every exported row with ``destination``: ``target`` or its ``batch_<id>.csv`` folder."""
    full = T.StructType(schema.fields + [T.StructField(FILE_NAME, T.StringType())])
    parts = []
    if fs.data_bytes(spark, target) > 0:
        parts.append(read_csv(spark, target, full).withColumn("destination", F.lit(TARGET)))
    if overflow_dir and fs.data_bytes(spark, overflow_dir) > 0:
        over = read_csv(spark, overflow_dir, full, recursiveFileLookup="true")
        folder = F.regexp_extract(F.col("_metadata.file_path"), r"/(batch_[0-9]+\.csv)/[^/]*$", 1)
        parts.append(over.select(*full.fieldNames(), folder.alias("destination")))
    if not parts:
        return spark.createDataFrame([], T.StructType(full.fields + [T.StructField("destination", T.StringType())]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_routes(spark: SparkSession, route_log: str) -> DataFrame:
    """The route log: one row per exported batch with its destination."""
    log = spark.read.text(route_log)
    return log.select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^batch_([0-9]+)$", 1).cast("bigint").alias("batch_id"),
        F.trim(F.col("value")).alias("destination"),
    )
