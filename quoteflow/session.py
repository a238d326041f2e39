"""Session settings and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or report
folders put them under the cluster's shared checkpoint folder, which the
session names in ``spark.checkpoint.dir``. A session without that setting
(a laptop, a unit test) gets a private folder once, recorded on the
session so that every later job of the same session agrees on it.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "quoteflow", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings every quoteflow job relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone: message times are UTC wall-clock text."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, and Spark runs in this process alone, is a
    private folder created and recorded; on a cluster that is an error.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"{CHECKPOINT_DIR_KEY} must name a folder that all executors of the cluster share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quoteflow-"))
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/quoteflow/{name}-{uuid.uuid4().hex[:12]}"


def with_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session with the same settings but for those given; the caller's own stays as it is."""
    if not settings:
        return spark
    own = spark.newSession()
    for key, value in (dict(spark.conf.getAll) | settings).items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def for_many_files(spark: SparkSession) -> SparkSession:
    """A session like the caller's for work on thousands of small files.

    Spark lists more than a few paths with a task for each of them; here it takes no more tasks
    than can run at once."""
    tasks = str(spark.sparkContext.defaultParallelism)
    return with_settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": tasks})


def run_together(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run steps that don't need each other at the same time, so that small Spark jobs needn't wait
    for one another. All have ended on return; if one failed, its error is raised."""
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``availableNow`` drains the source and stops, an interval fires on that period, and
    None starts each micro-batch as soon as the last one is done."""
    if trigger is None:
        return writer
    return writer.trigger(availableNow=True) if trigger == "availableNow" else writer.trigger(processingTime=trigger)
