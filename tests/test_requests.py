"""Request coercion, routing and the entry form's check."""

import json

import pytest

from quoteflow.functions.coerce import allow_duplicate_keys
from quoteflow.model.linear import LinearModel
from quoteflow.operators.requests import form_errors, normalize_requests, route_requests

BASE = {"Date": "2024-03-01", "Cryptomonnaie": "AAA", "PrixOuverture": 1.0, "PrixCloture": 2.0}
ABSENT = object()


def body_with_volume(volume):
    body = dict(BASE)
    if volume is not ABSENT:
        body["Volume"] = volume
    return json.dumps(body)


def routed(spark, bodies):
    allow_duplicate_keys(spark)
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id bigint, body string")
    return route_requests(df).orderBy("request_id").collect()


@pytest.mark.parametrize(
    "volume,error,prediction",
    [
        (200, None, 60.0),
        ("200", None, 60.0),
        (" 1_000 ", None, 100.0),
        ("1e3", None, 100.0),
        (True, None, 50.05),
        (ABSENT, None, 50.0),
        (None, "invalid_number", None),
        ("abc", "invalid_number", None),
        ("1__0", "invalid_number", None),
        ([1], "invalid_number", None),
        ("nan", "non_finite_feature", None),
        ("inf", "non_finite_feature", None),
        ("-Infinity", "non_finite_feature", None),
    ],
)
def test_volume_rules(spark, volume, error, prediction):
    (row,) = routed(spark, [body_with_volume(volume)])
    assert row.error == error
    if prediction is not None:
        model = LinearModel.recipe()
        assert abs(model.intercept + model.slope * row.Volume - prediction) < 1e-9


@pytest.mark.parametrize("body", ["[1]", "null", "", None, '{"Date": "2024-03-0', '"text"'])
def test_bodies_that_are_not_objects(spark, body):
    (row,) = routed(spark, [body])
    assert row.error == "malformed_json"


def test_repeated_key_takes_last_value_and_extra_keys_are_ignored(spark):
    (row,) = routed(spark, ['{"Volume": 1, "Volume": 2, "comment": "x", "Date": "d", "Cryptomonnaie": "c"}'])
    assert row.Volume == 2.0 and row.error is None and row.PrixOuverture == 0.0


def test_non_finite_open_and_close_pass(spark):
    body = json.dumps({**BASE, "PrixOuverture": "nan", "PrixCloture": "-inf", "Volume": 3})
    (row,) = routed(spark, [body])
    assert row.error is None and row.PrixOuverture != row.PrixOuverture and row.PrixCloture == float("-inf")


def test_normalize_keeps_only_objects(spark):
    allow_duplicate_keys(spark)
    df = spark.createDataFrame([(1, body_with_volume(5)), (2, "[1]")], "request_id bigint, body string")
    rows = normalize_requests(df, keep=["request_id"]).where("_object").collect()
    assert [r.request_id for r in rows] == [1]


@pytest.mark.parametrize(
    "volume,error",
    [
        (200, None),
        ("200", None),
        (ABSENT, "missing_field"),
        (None, "missing_field"),
        ("  ", "missing_field"),
        ("abc", "invalid_number"),
        (True, "invalid_number"),
        ("1_000", "invalid_number"),
        ("nan", "invalid_number"),
        ("inf", "invalid_number"),
    ],
)
def test_form_rule_on_volume(spark, volume, error):
    allow_duplicate_keys(spark)
    df = spark.createDataFrame([(1, body_with_volume(volume))], "request_id bigint, body string")
    assert form_errors(df, keep=["request_id"]).first().error == error


@pytest.mark.parametrize("date,error", [("2024-03-01", None), ("2024-02-30", "invalid_date"),
                                        ("01/03/2024", "invalid_date"), (20240301, "invalid_date"),
                                        ("", "missing_field")])
def test_form_rule_on_date(spark, date, error):
    allow_duplicate_keys(spark)
    body = json.dumps({**BASE, "Date": date, "Volume": 1})
    df = spark.createDataFrame([(1, body)], "request_id bigint, body string")
    assert form_errors(df, keep=["request_id"]).first().error == error


def test_accepted_and_rejected_partition_the_requests(spark):
    bodies = [body_with_volume(v) for v in (1, None, "abc", "nan", ABSENT)] + ["[1]"]
    rows = routed(spark, bodies)
    accepted = [r.request_id for r in rows if r.error is None]
    rejected = [r.request_id for r in rows if r.error is not None]
    assert sorted(accepted + rejected) == list(range(len(bodies)))
    assert not set(accepted) & set(rejected)


def test_strict_routing_applies_the_form_rule_first(spark):
    allow_duplicate_keys(spark)
    bodies = [body_with_volume(ABSENT), body_with_volume("nan"), body_with_volume(5)]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id bigint, body string")
    lenient = {r.request_id: r.error for r in route_requests(df).collect()}
    strict = {r.request_id: r.error for r in route_requests(df, strict=True).collect()}
    assert lenient == {0: None, 1: "non_finite_feature", 2: None}
    assert strict == {0: "missing_field", 1: "invalid_number", 2: None}
