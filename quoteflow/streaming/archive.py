"""Keep a topic's records beyond the broker's retention.

Records are stored as they came, in Parquet files by UTC day of their broker time. The
file sink's own log lists the files of finished micro-batches, so a restart or a replay
neither loses a record nor stores one twice. Nothing is parsed or left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quoteflow.schemas import TOPIC_RECORD
from quoteflow.session import with_trigger
from quoteflow.sources.topics import Topic
from quoteflow.streaming.compaction import CompactedOutput

DAY = "day"


def start_archive(spark: SparkSession, source: Topic, out: str, checkpoint: str, trigger: str | None = None,
                  parts: int | None = None, **source_options: str) -> StreamingQuery:
    """Start archiving the topic, from its earliest record or from ``checkpoint``.

    ``source_options`` bound how much a micro-batch reads (``maxOffsetsPerTrigger`` on Kafka,
    ``maxFilesPerTrigger`` on folders). A micro-batch writes one file for each day and task;
    ``parts`` sets the number of tasks, which is the source's own unless given.
    """
    names = TOPIC_RECORD.fieldNames()
    records = source.read_stream(spark, starting="earliest", checkpoint=checkpoint, **source_options).select(*names)
    if parts:
        records = records.repartition(parts)
    writer = (
        records.withColumn(DAY, F.to_date("timestamp")).writeStream.format("parquet").partitionBy(DAY)
        .option("path", out).option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


def archive_files(out: str) -> CompactedOutput:
    """The archive's files, which can be merged by day while the stream goes on."""
    return CompactedOutput(out, T.StructType([*TOPIC_RECORD.fields, T.StructField(DAY, T.DateType())]), DAY)


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """All archived records with their day."""
    return archive_files(out).read(spark)


def compacted_days(spark: SparkSession, out: str) -> DataFrame:
    """Merge the archive's files, then report each day: its records, their offsets and bytes, and
    its number of files before and after."""
    files = archive_files(out)
    counted = lambda: {name.removeprefix(f"{DAY}="): len(paths) for name, paths in files.files_by_partition(spark).items()}
    before = counted()
    files.compact(spark)
    sizes = [(day, n, counts[day]) for counts in [counted()] for day, n in before.items()]
    sizes = spark.createDataFrame(sizes, f"{DAY} string, files_before bigint, files_after bigint").withColumn(DAY, F.to_date(DAY))
    days = files.read(spark).groupBy(DAY).agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
    )
    return days.join(sizes, DAY)
