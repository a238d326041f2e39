"""Legal but unusual input: odd blanks, text after JSON, line breaks in names, odd paths."""

import json

import pytest
from pyspark.sql import functions as F

from quoteflow import session
from quoteflow.functions.json_text import is_one_value, json_string
from quoteflow.functions.messages import is_json_object
from quoteflow.model.linear import LinearModel
from quoteflow.operators.requests import route_requests
from quoteflow.sinks.files import read_csv, single_file_export
from quoteflow.sources import fs
from quoteflow.streaming.export import RoutedCsvExport

NAMES = ["plain", "a\u0085b", "a b", 'say "hi"', "back\\slash", "line\nbreak", "return\rhere", "both\r\nends", "é🙂", ""]


def test_odd_requests_get_codes_and_do_not_stop_the_others(spark):
    request = lambda volume: json.dumps({"Date": "2024-01-01", "Cryptomonnaie": "A", "PrixOuverture": 1, "PrixCloture": 2, "Volume": volume}, ensure_ascii=False)
    bodies = {request("5 "): None, request("5\u0085"): None, request("5 5"): "invalid_number", request(5) + " x": "malformed_json", request(5) * 2: "malformed_json", request(5) + "\n": None, request(5) + "," + request(6): "malformed_json"}
    table = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    rows = route_requests(table).orderBy("request_id").collect()
    assert [r.error for r in rows] == list(bodies.values())
    assert rows[0].Volume == rows[1].Volume == 5.0


def test_one_json_value(spark):
    texts = {'{"a": 1}': True, '{"a": {"b": NaN}} ': True, '{"a": "}{"}': True, '{"a": 1} x': False, '{"a": 1}{"a": 2}': False, '{"a": {"b": 1}}, {}': False, "": False, '{"a": "' + "\\\\n" * 20000 + '"}': True}
    table = spark.createDataFrame(list(enumerate(texts)), "i long, t string")
    found = table.select("i", is_one_value(F.col("t")).alias("one"), is_json_object("t").alias("object")).orderBy("i").collect()
    assert [r.one for r in found] == [r.object for r in found] == list(texts.values())


def test_names_survive_json_and_csv(spark, scratch):
    table = spark.createDataFrame(list(enumerate(NAMES)), "i int, name string")
    encoded = {r.i: r.text for r in table.select("i", json_string(F.col("name")).alias("text")).collect()}
    assert {i: json.loads(text) for i, text in encoded.items()} == dict(enumerate(NAMES))
    single_file_export(table, f"{scratch}/names")
    assert {r.i: r.name for r in read_csv(spark, f"{scratch}/names", table.schema).collect()} == dict(enumerate(NAMES))


def test_a_failed_move_fails_the_batch(spark, scratch, monkeypatch):
    export = RoutedCsvExport(f"{scratch}/target", f"{scratch}/more", f"{scratch}/routes", parts=2)
    batch = spark.range(10)
    with monkeypatch.context() as broken:
        broken.setattr(fs, "rename", lambda *_: False)
        with pytest.raises(OSError, match="run again"):
            export(batch, 0)
    export(batch, 0)
    assert spark.read.csv(f"{scratch}/target").count() == 10
    assert len([p for p in fs.list_files(spark, f"{scratch}/target") if "part-" in p]) == 2


def test_fit_keeps_digits_far_from_zero(spark):
    table = spark.range(10).selectExpr("1e9 + id as Volume", "3.0 + 2.0 * id as PrixCloture")
    assert abs(LinearModel.fit(table).slope - 2.0) < 1e-6


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    class Context:
        master = "spark://host:7077"
        getConf = lambda self: {}
        getCheckpointDir = lambda self: None

    class Session:
        conf, sparkContext = {}, Context()

    with pytest.raises(ValueError, match="share"):
        session.checkpoint_root(Session())
