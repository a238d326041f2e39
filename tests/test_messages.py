"""Payload decoding, JSON parsing, event time, window means and JSON encoding."""

import datetime as dt
import json

import pytest

from quoteflow.functions.messages import LENIENT_PATTERNS, parse_event_time
from quoteflow.operators.windows import flatten_window, parse_quotes, quarantine_reason, tumbling_mean, window_mean_json
from quoteflow.schemas import TOPIC_RECORD


def records(spark, payloads):
    rows = [(None, None if p is None else bytearray(p.encode()), "send-crypto", 0, i, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def message(date, asset="A", close=1.0, **extra):
    body = {"Date": date, "Cryptomonnaie": asset, "PrixOuverture": 1.0, "PrixCloture": close, "Volume": 2.0}
    body.update(extra)
    return json.dumps(body)


@pytest.mark.parametrize(
    "text,strict,lenient",
    [
        ("2024-03-01 10:00:00", dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1, 10)),
        ("2024-03-01", None, dt.datetime(2024, 3, 1)),
        ("2024-03-01T10:00:00", None, None),
        ("2024-03-01 10:00:00.5", None, None),
        ("2024-02-30 10:00:00", None, None),
        (" 2024-03-01 10:00:00", None, None),
        (None, None, None),
    ],
)
def test_event_time_patterns(spark, text, strict, lenient):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(parse_event_time("s").alias("a"), parse_event_time("s", LENIENT_PATTERNS).alias("b")).first()
    assert (row.a, row.b) == (strict, lenient)


def test_parse_fixed_schema(spark):
    payloads = [
        '{"Date": "x", "Cryptomonnaie": "A", "PrixOuverture": 1.5, "PrixCloture": "2.5", "Volume": NaN, "note": "n"}',
        '{"Date": "x", "Cryptomonnaie": "A", "prixCloture": 3.0}',
        "[1]",
        "",
        None,
        '{"Date": "2026-03-02 03:58:20", "Cryptomonnaie": "',  # made-up truncated payload
    ]
    rows = parse_quotes(records(spark, payloads)).orderBy("offset").collect()
    first = rows[0]
    assert first.PrixOuverture == 1.5 and first.PrixCloture is None and first.Volume != first.Volume
    assert rows[1].PrixCloture is None and rows[1].Cryptomonnaie == "A"
    for r in rows[2:]:
        assert (r.Date, r.Cryptomonnaie, r.PrixCloture, r.Volume) == (None, None, None, None)
    assert rows[3].json_string == "" and rows[4].json_string is None


def test_quarantine_reasons(spark):
    payloads = [message("2024-03-01 10:00:00"), message("2024-03-01"), "[1]", None, "", message(None)]
    parsed = parse_quotes(records(spark, payloads))
    reasons = [r.reason for r in parsed.select("offset", quarantine_reason(parsed).alias("reason")).orderBy("offset").collect()]
    assert reasons == [None, "bad_time", "not_json", "not_json", "not_json", "bad_time"]


def test_tumbling_mean_windows_nulls_and_nan(spark):
    payloads = [
        message("2024-03-01 10:01:00", close=10.0),
        message("2024-03-01 10:09:59", close=20.0),
        message("2024-03-01 10:10:00", close=100.0),
        message("2024-03-01 10:02:00", asset=None, close=5.0),
        message("2024-03-01 10:03:00", asset="B", close=None),
        json.dumps({"Date": "2024-03-01 10:04:00", "Cryptomonnaie": "C", "PrixCloture": 1.0}).replace("1.0", "NaN"),
        message("bad", close=999.0),
    ]
    means = flatten_window(tumbling_mean(parse_quotes(records(spark, payloads)))).collect()
    got = {(r.Cryptomonnaie, r.window_start.minute): r.PrixCloture_Moyen for r in means}
    assert got[("A", 0)] == 15.0 and got[("A", 10)] == 100.0
    assert got[(None, 0)] == 5.0 and got[("B", 0)] is None
    assert got[("C", 0)] != got[("C", 0)]
    assert len(got) == 5


def test_window_json_message(spark):
    means = tumbling_mean(parse_quotes(records(spark, [message("2024-03-01 10:01:00", close=20.0)])))
    value = means.select(window_mean_json(means).alias("v")).first().v
    assert json.loads(value) == {
        "Cryptomonnaie": "A",
        "window": {"start": "2024-03-01T10:00:00.000Z", "end": "2024-03-01T10:10:00.000Z"},
        "PrixCloture_Moyen": 20.0,
    }
    assert list(json.loads(value)) == ["Cryptomonnaie", "window", "PrixCloture_Moyen"]


def test_window_json_leaves_null_fields_out(spark):
    means = tumbling_mean(parse_quotes(records(spark, [message("2024-03-01 10:01:00", asset=None, close=None)])))
    value = means.select(window_mean_json(means).alias("v")).first().v
    assert list(json.loads(value)) == ["window"]


def test_quote_message_json_keeps_nulls_and_non_finite(spark):
    from quoteflow.functions.messages import quote_message_json
    from quoteflow.schemas import QUOTE

    df = spark.createDataFrame(
        [(dt.date(2024, 3, 1), 'a "q",b', float("nan"), float("inf"), None)], QUOTE
    )
    value = df.select(quote_message_json(df).alias("v")).first().v
    parsed = json.loads(value)
    assert parsed["Date"] == "2024-03-01" and parsed["Cryptomonnaie"] == 'a "q",b'
    assert parsed["PrixOuverture"] != parsed["PrixOuverture"] and parsed["PrixCloture"] == float("inf")
    assert "Volume" in parsed and parsed["Volume"] is None
    assert "NaN" in value and '"NaN"' not in value


def test_quoted_non_finite_words_are_text_not_numbers(spark):
    payloads = [
        '{"Date": "x", "PrixOuverture": "NaN", "PrixCloture": NaN, "Volume": "Infinity"}',
        '{"Date": "x", "PrixOuverture": Infinity, "PrixCloture": "1.5", "Volume": -Infinity}',
    ]
    first, second = parse_quotes(records(spark, payloads)).orderBy("offset").collect()
    assert first.PrixOuverture is None and first.PrixCloture != first.PrixCloture and first.Volume is None
    assert second.PrixOuverture == float("inf") and second.PrixCloture is None and second.Volume == float("-inf")
