"""Jobs over the stored tables compared with plain-Python versions of the same rules."""

import collections
import datetime as dt
import json
import math
import re
import struct

import duckdb
import pytest

from quoteflow.plans import requests_jobs, stream_jobs, ticks

SCALES = ["sf0.01", "odd"]
ABSENT = object()


def table(folder, name, sql="*"):
    return duckdb.connect().execute(f"SELECT {sql} FROM read_parquet('{folder}/{name}.parquet')").fetchall()


def folder_of(data_dir, scale):
    return f"{data_dir}/{scale}"


# ---- requests --------------------------------------------------------------

def py_number(value):
    if value is ABSENT:
        return 0.0
    if value is None or isinstance(value, (list, dict)):
        return None
    if isinstance(value, bool):
        return 1.0 if value else 0.0
    if isinstance(value, (int, float)):
        return float(value)
    try:
        return float(value)
    except ValueError:
        return None


def py_route(body):
    try:
        data = json.loads(body)
    except (TypeError, ValueError):
        return "malformed_json", None
    if not isinstance(data, dict):
        return "malformed_json", None
    numbers = [py_number(data.get(k, ABSENT)) for k in ("PrixOuverture", "PrixCloture", "Volume")]
    if any(n is None for n in numbers):
        return "invalid_number", None
    if math.isnan(numbers[2]) or math.isinf(numbers[2]):
        return "non_finite_feature", None
    return None, (data.get("Date"), data.get("Cryptomonnaie"), *numbers, 50 + 0.05 * numbers[2])


@pytest.mark.parametrize("scale", SCALES)
def test_routing_matches_plain_python(spark, data_dir, scale, scratch):
    folder = folder_of(data_dir, scale)
    expected_rejects, expected_scored = {}, {}
    for request_id, body in table(folder, "scoring_requests", "request_id, body"):
        error, scored = py_route(body)
        if error:
            expected_rejects[request_id] = error
        else:
            expected_scored[request_id] = scored
    rejects = {r.request_id: r.error for r in requests_jobs.route_rejects(spark, folder, f"{scratch}/rejects").collect()}
    assert rejects == expected_rejects
    scored = requests_jobs.score_publish(spark, folder, f"{scratch}/scoring").collect()
    assert len(scored) == len(expected_scored)
    for row in scored:
        exp = expected_scored[row.request_id]
        assert (row.Date, row.Cryptomonnaie) == exp[:2]
        for got, want in zip(row[3:], exp[2:]):
            assert got == pytest.approx(want, rel=1e-12, nan_ok=True)


# ---- messages --------------------------------------------------------------

def f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def py_message(value):
    if value is None:
        return (None,) * 5
    try:
        data = json.loads(bytes(value).decode("utf-8"))
    except ValueError:
        return (None,) * 5
    if not isinstance(data, dict):
        return (None,) * 5
    out = []
    for key in ("Date", "Cryptomonnaie"):
        v = data.get(key)
        out.append(v if isinstance(v, str) else None)
    for key in ("PrixOuverture", "PrixCloture", "Volume"):
        v = data.get(key)
        out.append(f32(float(v)) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
    return tuple(out)


def py_event_time(text):
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("scale", SCALES)
def test_message_parsing_matches_plain_python(spark, data_dir, scale):
    folder = folder_of(data_dir, scale)
    expected = {o: py_message(v) for o, v in table(folder, "quote_ticks", '"offset", value')}
    got = {r.offset: tuple(r[1:]) for r in ticks.parse_quote_messages(spark, folder).collect()}
    assert got.keys() == expected.keys()
    bad = [o for o in got if not all(same(a, b) for a, b in zip(got[o], expected[o]))]
    assert bad == []
    times = {r.offset: r.event_time for r in ticks.parse_event_time(spark, folder).collect()}
    assert times == {o: py_event_time(m[0]) for o, m in expected.items()}


def window_start(t, minutes):
    epoch = int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    start = epoch - epoch % (minutes * 60)
    return dt.datetime.fromtimestamp(start, dt.timezone.utc).replace(tzinfo=None)


def py_means(records, minutes):
    groups = collections.defaultdict(list)
    for offset, (date, asset, _o, close, _v) in records:
        t = py_event_time(date)
        if t is not None:
            groups[(asset, window_start(t, minutes))].append(close)
    out = {}
    for key, closes in groups.items():
        values = [c for c in closes if c is not None]
        out[key] = sum(values) / len(values) if values else None
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_window_means_match_plain_python(spark, data_dir, scale):
    folder = folder_of(data_dir, scale)
    records = [(o, py_message(v)) for o, v in table(folder, "quote_ticks", '"offset", value')]
    for minutes, job in ((10, ticks.tumbling_mean), (60, ticks.hourly_mean_close)):
        expected = py_means(records, minutes)
        got = {(r.Cryptomonnaie, r.window_start): r.PrixCloture_Moyen for r in job(spark, folder).collect()}
        assert got.keys() == expected.keys()
        for key, mean in expected.items():
            assert got[key] == pytest.approx(mean, rel=1e-9, nan_ok=True) if mean is not None else got[key] is None


# ---- hour-by-hour watermark -------------------------------------------------

def py_hourly_runs(folder):
    rows = table(folder, "quote_ticks", '"offset", "timestamp", value')
    runs = collections.defaultdict(list)
    for offset, ts, value in rows:
        hour = ts.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        runs[hour].append((offset, py_message(value)))
    max_seen, late, per_run = None, set(), {}
    open_windows, emitted_means = collections.defaultdict(list), {}
    delay = dt.timedelta(minutes=10)
    for hour in sorted(runs):
        watermark = None if max_seen is None else max_seen - delay
        dropped = counted = 0
        for offset, message in runs[hour]:
            t = py_event_time(message[0])
            if t is None:
                continue
            start = window_start(t, 10)
            end = start + dt.timedelta(minutes=10)
            if watermark is not None and end <= watermark:
                late.add(offset)
                dropped += 1
            else:
                counted += 1
                open_windows[(message[1], start)].append(message[3])
            max_seen = t if max_seen is None or t > max_seen else max_seen
        after = None if max_seen is None else max_seen - delay
        closing = [k for k in open_windows if after is not None and k[1] + dt.timedelta(minutes=10) <= after]
        for key in closing:
            closes = [c for c in open_windows.pop(key) if c is not None]
            emitted_means[key] = sum(closes) / len(closes) if closes else None
        per_run[hour] = (len(runs[hour]), counted, dropped, len(closing), after)
    return late, per_run, emitted_means


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_watermark_matches_a_simulation(spark, data_dir, scale):
    folder = folder_of(data_dir, scale)
    late, per_run, means = py_hourly_runs(folder)
    got_late = {r.offset for r in stream_jobs.late_rows_dropped(spark, folder).collect()}
    assert got_late == late
    got_runs = {
        r.run_hour: (r.records, r.counted, r.dropped_late, r.emitted, r.watermark_after)
        for r in stream_jobs.watermark_by_run(spark, folder).collect()
    }
    assert got_runs == per_run
    got_means = {(r.Cryptomonnaie, r.window_start): r.PrixCloture_Moyen
                 for r in stream_jobs.restarted_window_means(spark, folder).collect()}
    assert got_means.keys() == means.keys()
    for key, mean in means.items():
        assert got_means[key] == pytest.approx(mean, rel=1e-9, nan_ok=True) if mean is not None else got_means[key] is None
