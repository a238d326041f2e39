"""Message topics as Spark sources and sinks.

A topic is a Spark data source plus options. In deployment it is Kafka
(``format="kafka"`` with ``kafka.bootstrap.servers`` and the topic name);
the Kafka connector must then be on the classpath. A topic can also be a
folder of Parquet files holding the same record columns (``value`` bytes,
optional ``key``, ``topic``, ``timestamp``), which is how jobs run where no
broker is reachable, and how the tests drive every job. Each writer gets
its own sub-folder and readers take them all by glob, since a streaming
file sink keeps a commit log that hides files written beside it by others.

Messages are unkeyed and UTF-8 JSON, as the quote producers write them.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quoteflow.schemas import TOPIC_RECORD
from quoteflow.session import prepare
from quoteflow.sources import fs


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: ``name``, Spark ``format`` and connection ``options``.

    For ``format="parquet"`` the ``path`` is the topic's root folder; its
    records are the Parquet files of its writers' sub-folders, or, with
    ``files``, what is directly under ``path`` and matches that glob (a stored
    table of records read as a topic; it may be a file or a folder of part files).
    """

    name: str
    format: str = "kafka"
    options: dict = field(default_factory=dict)
    path: str | None = None
    files: str | None = None

    @property
    def is_kafka(self) -> bool:
        """True when the topic lives on a Kafka broker."""
        return self.format == "kafka"

    def _files_location(self) -> str:
        return fs.entries_like(self.path, self.files) if self.files else f"{self.path.rstrip('/')}/*/"

    # ---- reading -------------------------------------------------------
    def read(self, spark: SparkSession, starting: str = "earliest") -> DataFrame:
        """All records currently in the topic, as a batch."""
        prepare(spark)
        if self.is_kafka:
            return (
                spark.read.format("kafka").options(**self.options)
                .option("subscribe", self.name).option("startingOffsets", starting).load()
            )
        return spark.read.schema(_FILE_RECORD).parquet(self._files_location())

    def read_stream(self, spark: SparkSession, starting: str = "latest", checkpoint: str | None = None,
                    **source_options: str) -> DataFrame:
        """The topic as a stream. A fresh query starts at ``starting``; a restarted one at its checkpoint.

        A folder-backed topic has no offsets; "latest" there means that files
        present when the query first starts on ``checkpoint`` are never read.
        The start time is kept in a marker beside the checkpoint.
        """
        prepare(spark)
        if self.is_kafka:
            reader = (
                spark.readStream.format("kafka").options(**self.options)
                .option("subscribe", self.name).option("startingOffsets", starting)
            )
            for key, value in source_options.items():
                reader = reader.option(key, value)
            return reader.load()
        reader = spark.readStream.schema(_FILE_RECORD)
        for key, value in source_options.items():
            reader = reader.option(key, value)
        records = reader.parquet(self._files_location())
        if starting == "latest" and checkpoint is not None:
            start_ms = _start_marker(spark, checkpoint)
            if start_ms is not None:
                modified = F.unix_millis(F.col("_metadata.file_modification_time"))
                records = records.where(modified > F.lit(start_ms)).select(*_FILE_RECORD.fieldNames())
        return records

    # ---- writing -------------------------------------------------------
    def publish(self, values: DataFrame) -> None:
        """Append every row's ``value`` as one unkeyed message (batch)."""
        records = _as_records(values, self.name)
        if self.is_kafka:
            records.select("value").write.format("kafka").options(**self.options).option("topic", self.name).save()
            return
        records.write.mode("append").parquet(f"{self.path.rstrip('/')}/w-{uuid.uuid4().hex[:12]}")

    def publish_owned(self, values: DataFrame, owner: str) -> None:
        """Publish into a sub-folder owned by ``owner`` (a batch id), replacing an earlier attempt.

        On Kafka this is an ordinary (at-least-once) publish.
        """
        records = _as_records(values, self.name)
        if self.is_kafka:
            records.select("value").write.format("kafka").options(**self.options).option("topic", self.name).save()
            return
        records.write.mode("overwrite").parquet(f"{self.path.rstrip('/')}/{owner}")

    def publish_once(self, values: DataFrame, owner: str) -> None:
        """Publish into a sub-folder owned by ``owner`` (a batch id), unless it is there already.

        The messages are written elsewhere and appear all at once, so a stream that reads the topic
        meanwhile gets each of them once, also when the batch is replayed. On Kafka this is an
        ordinary (at-least-once) publish.
        """
        if self.is_kafka:
            self.publish_owned(values, owner)
            return
        spark, root = values.sparkSession, self.path.rstrip("/")
        if not fs.exists(spark, f"{root}/{owner}"):
            attempt = f"{root}-attempts/{owner}-{uuid.uuid4().hex[:12]}"
            _as_records(values, self.name).write.parquet(attempt)
            if not fs.rename(spark, attempt, f"{root}/{owner}"):
                raise OSError(f"could not move {attempt} into the topic; the batch has to run again")

    def publish_stream(self, values: DataFrame, checkpoint: str, writer_id: str = "stream") -> DataStreamWriter:
        """A stream writer appending every row's ``value``; start it with the trigger of choice."""
        records = _as_records(values, self.name)
        if self.is_kafka:
            return (
                records.select("value").writeStream.format("kafka").options(**self.options)
                .option("topic", self.name).option("checkpointLocation", checkpoint).outputMode("append")
            )
        return (
            records.writeStream.format("parquet").option("path", f"{self.path.rstrip('/')}/{writer_id}")
            .option("checkpointLocation", checkpoint).outputMode("append")
        )


_FILE_RECORD = TOPIC_RECORD


def _start_marker(spark: SparkSession, checkpoint: str) -> int | None:
    """The first-start time of a "latest" query on ``checkpoint`` (written on its first start)."""
    marker = f"{checkpoint.rstrip('/')}-start"
    text = fs.read_text(spark, marker)
    if text is not None:
        return int(text)
    if fs.exists(spark, checkpoint):
        return None
    now_ms = int(time.time() * 1000)
    fs.write_text(spark, marker, str(now_ms))
    return now_ms


def _as_records(values: DataFrame, topic: str) -> DataFrame:
    value = F.col("value")
    if dict(values.dtypes)["value"] != "binary":
        value = F.encode(F.col("value").cast("string"), "UTF-8")
    return values.select(
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
