"""Streams driven run by run with ``availableNow`` on one checkpoint: no sleeps, no broker."""

import datetime as dt
import json

from quoteflow.schemas import QUOTE
from quoteflow.sources.topics import Topic
from quoteflow.streaming import export as ex
from quoteflow.streaming import running_mean
from quoteflow.streaming.running_mean import current_means, start_running_means


def publish(spark, topic, items):
    values = [(json.dumps({"Date": f"2024-03-01 {t}:00", "Cryptomonnaie": a, "PrixCloture": c}),) for t, a, c in items]
    topic.publish(spark.createDataFrame(values, "value string"))


def test_running_means_replace_touched_assets(spark, scratch):
    source = Topic("in", format="parquet", path=f"{scratch}/in")
    checkpoint, out = f"{scratch}/ck", f"{scratch}/means"
    publish(spark, source, [("10:01", "A", 10), ("10:02", "B", 4)])
    start_running_means(spark, source, out, checkpoint).awaitTermination()
    publish(spark, source, [("11:01", "A", 20)])
    source.publish(spark.createDataFrame([("[1]",)], "value string"))
    start_running_means(spark, source, out, checkpoint).awaitTermination()
    got = {r.Cryptomonnaie: (r.messages, r.PrixCloture_Moyen) for r in current_means(spark, out).collect()}
    assert got == {"A": (2, 15.0), "B": (1, 4.0)}


def test_running_means_are_read_from_the_last_whole_report(spark, scratch, monkeypatch):
    monkeypatch.setattr(running_mean, "WHOLE_EVERY", 2)
    source = Topic("in", format="parquet", path=f"{scratch}/in")
    checkpoint, out = f"{scratch}/ck", f"{scratch}/means"
    for asset, close in (("A", 10), ("B", 4), ("A", 20), ("C", 1)):
        publish(spark, source, [("10:01", asset, close)])
        start_running_means(spark, source, out, checkpoint).awaitTermination()
    assert {r.Cryptomonnaie for r in spark.read.parquet(f"{out}/batch=2").collect()} == {"A", "B"}
    means = current_means(spark, out)
    assert all("batch=2/" in f or "batch=3/" in f for f in means.inputFiles())
    got = {r.Cryptomonnaie: (r.messages, r.PrixCloture_Moyen) for r in means.collect()}
    assert got == {"A": (2, 15.0), "B": (1, 4.0), "C": (1, 1.0)}


def land(spark, folder, name, rows):
    """Write ``rows`` as one Parquet file named ``name`` directly in ``folder``."""
    from quoteflow.sources import fs

    staging = f"{folder}-staging/{name}"
    spark.createDataFrame(rows, QUOTE).coalesce(1).write.parquet(staging)
    (part,) = [n for n in fs.list_names(spark, staging) if n.endswith(".parquet")]
    fs.rename(spark, f"{staging}/{part}", f"{folder}/{name}")


def quote(i):
    return (dt.date(2024, 3, 1), f"A{i}", 1.0, 2.0, float(i))


def test_export_routes(spark, scratch):
    watched, target, overflow, ck = (f"{scratch}/{n}" for n in ("watched", "target", "overflow", "ck"))
    land(spark, watched, "empty", [])
    ex.start_file_export(spark, watched, target, overflow, ck).awaitTermination()
    assert ex.read_export(spark, target, overflow).count() == 0
    land(spark, watched, "f1", [quote(1), quote(2)])
    ex.start_file_export(spark, watched, target, overflow, ck).awaitTermination()
    land(spark, watched, "f2", [quote(3), quote(4)])
    ex.start_file_export(spark, watched, target, overflow, ck).awaitTermination()
    rows = ex.read_export(spark, target, overflow).collect()
    # The empty file was batch 0: it wrote nothing, so batch 1 created the target.
    assert sorted((r.Volume, r.destination) for r in rows) == [
        (1.0, "target"), (2.0, "target"), (3.0, "batch_2.csv"), (4.0, "batch_2.csv")
    ]
    assert all(r.file_name.split("/")[-1] in ("f1", "f2") for r in rows)
    ex.start_file_export(spark, watched, target, overflow, ck).awaitTermination()
    assert ex.read_export(spark, target, overflow).count() == 4


def test_export_bounds_its_batches_and_writes_several_parts(spark, scratch):
    watched, target, overflow, ck = (f"{scratch}/{n}" for n in ("watched", "target", "overflow", "ck"))
    for name in ("f1", "f2"):
        land(spark, watched, name, [quote(i) for i in range(4)])
    ex.start_file_export(spark, watched, target, overflow, ck, parts=2, maxFilesPerTrigger="1").awaitTermination()
    rows = ex.read_export(spark, target, overflow)
    assert {r.destination: r["count"] for r in rows.groupBy("destination").count().collect()} == {"target": 4, "batch_1.csv": 4}
    assert spark.read.text(target).selectExpr("_metadata.file_name").distinct().count() == 2


def test_export_replay_replaces_partial_output(spark, scratch):
    watched, target, overflow, ck = (f"{scratch}/{n}" for n in ("watched", "target", "overflow", "ck"))
    routes = f"{scratch}/routes"
    attempts = {}

    class FailFirst(ex.RoutedCsvExport):
        def __call__(self, batch, batch_id):
            attempts[batch_id] = attempts.get(batch_id, 0) + 1
            if batch_id == 1 and attempts[batch_id] == 1:
                self.write(batch.limit(1), self.choose_route(batch.sparkSession, batch_id), batch_id)
                raise RuntimeError("failure made up for the test")
            super().__call__(batch, batch_id)

    export = FailFirst(target, overflow, routes)
    land(spark, watched, "f1", [quote(1)])
    ex.start_file_export(spark, watched, target, overflow, ck, batch_function=export).awaitTermination()
    land(spark, watched, "f2", [quote(2), quote(3), quote(4)])
    failed = False
    try:
        ex.start_file_export(spark, watched, target, overflow, ck, batch_function=export).awaitTermination()
    except Exception:
        failed = True
    assert failed
    ex.start_file_export(spark, watched, target, overflow, ck, batch_function=export).awaitTermination()
    rows = ex.read_export(spark, target, overflow).collect()
    assert sorted((r.Volume, r.destination) for r in rows) == [
        (1.0, "target"), (2.0, "batch_1.csv"), (3.0, "batch_1.csv"), (4.0, "batch_1.csv")
    ]


def test_export_refuses_paths_inside_the_watched_folder(spark, scratch):
    import pytest

    with pytest.raises(ValueError):
        ex.start_file_export(spark, f"{scratch}/w", f"{scratch}/w/target", None, f"{scratch}/ck")
