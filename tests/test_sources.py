"""Topics, CSV scans and file-system helpers."""

import os

import pytest
from pyspark.sql import functions as F

from quoteflow.session import for_many_files
from quoteflow.sources import fs
from quoteflow.sources.topics import Topic


def values(spark, topic):
    return sorted(r.v for r in topic.read(spark).select(F.col("value").cast("string").alias("v")).collect())


def test_folder_topic_publish_and_read(spark, scratch):
    topic = Topic("t", format="parquet", path=f"{scratch}/t")
    topic.publish(spark.createDataFrame([("a",), ("b",)], "value string"))
    topic.publish(spark.createDataFrame([("c",)], "value string"))
    assert values(spark, topic) == ["a", "b", "c"]
    record = topic.read(spark).first()
    assert record.key is None and record.topic == "t"


def test_batch_owned_publish_replaces_only_its_own_folder(spark, scratch):
    topic = Topic("t", format="parquet", path=f"{scratch}/t")
    topic.publish(spark.createDataFrame([("kept",)], "value string"))
    topic.publish_owned(spark.createDataFrame([("first attempt",)], "value string"), "batch-7")
    topic.publish_owned(spark.createDataFrame([("replay",)], "value string"), "batch-7")
    assert values(spark, topic) == ["kept", "replay"]


def test_table_of_records_read_as_a_topic(spark, data_dir):
    topic = Topic("send-crypto", format="parquet", path=f"{data_dir}/sf0.001", files="quote_ticks.parquet")
    assert topic.read(spark).count() == spark.read.parquet(f"{data_dir}/sf0.001/quote_ticks.parquet").count()


def test_kafka_topics_use_the_kafka_source(spark):
    topic = Topic("send-crypto", options={"kafka.bootstrap.servers": "localhost:1"})
    with pytest.raises(Exception) as failure:
        topic.read(spark).collect()
    assert "kafka" in str(failure.value).lower()


def test_file_helpers(spark, scratch):
    folder = f"{scratch}/f"
    fs.write_text(spark, f"{folder}/part-b000001-00000.csv", "x")
    fs.write_text(spark, f"{folder}/part-b000002-00000.csv", "yy")
    fs.write_text(spark, f"{folder}/_SUCCESS", "")
    assert fs.read_text(spark, f"{folder}/part-b000001-00000.csv") == "x"
    assert fs.data_bytes(spark, folder) == 3
    assert fs.remove_files_with_prefix(spark, folder, "part-b000001-") == 1
    assert sorted(fs.list_names(spark, folder)) == ["_SUCCESS", "part-b000002-00000.csv"]
    assert fs.read_text(spark, f"{folder}/missing") is None and fs.data_bytes(spark, f"{scratch}/none") == 0


def test_many_files_are_listed_by_few_tasks(spark, scratch):
    context = spark.sparkContext
    paths = [f"{scratch}/{k}.txt" for k in range(40 + context.defaultParallelism)]
    for path in paths:
        fs.write_text(spark, path, "x")
    context.setJobGroup(scratch, "listing")
    assert len(for_many_files(spark).read.text(paths).inputFiles()) == len(paths)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(s.numTasks <= context.defaultParallelism for s in stages)
