"""Landing-tree jobs over the stored landing table, and more round trips, checked against plain Python."""

import collections
import csv
import datetime as dt
import json
import math
import os
import re

import pytest

from quoteflow.plans import model_jobs, requests_jobs, stream_jobs

from test_bruteforce import folder_of, table


@pytest.fixture(params=["sf0.01", "odd"])
def scale(request):
    return request.param


def write_tree(folder, root):
    files = {}
    for path, content in table(folder, "landing_files", "path, content"):
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as f:
            f.write(content)
        files[path] = content
    return files


def data_lines(content):
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in content.split("\n")]
    return [next(csv.reader([ln])) for ln in lines[1:] if ln]


def number(cell):
    try:
        return float(cell) if cell not in (None, "") else None
    except ValueError:
        return None


def day(cell):
    try:
        return dt.date.fromisoformat(cell) if cell and len(cell) == 10 else None
    except ValueError:
        return None


def quote_row(cells):
    cells = cells + [None] * 5
    return (day(cells[0]), cells[1] or None, number(cells[2]), number(cells[3]), number(cells[4]))


def is_quote_file(path):
    name = path.rsplit("/", 1)[-1]
    return name.endswith(".csv") and name != "ventes_globales.csv"


def test_scored_messages_read_back_as_the_scored_rows(spark, data_dir, scale, scratch):
    folder = folder_of(data_dir, scale)
    scored = {r.request_id: r for r in requests_jobs.score_publish(spark, folder, f"{scratch}/a").collect()}
    messages = requests_jobs.scored_messages_json(spark, folder, f"{scratch}/b").collect()
    assert len(messages) == len(scored)
    for m in messages:
        body = json.loads(m.value)
        assert sorted(body) == sorted(["Date", "Cryptomonnaie", "PrixOuverture", "PrixCloture", "Volume",
                                       "Predicted_PrixCloture"])
        row = scored[m.request_id]
        for key in body:
            a, b = body[key], row[key]
            assert (isinstance(a, float) and math.isnan(a) and math.isnan(b)) or a == b


def test_replay_equals_the_stream_report(spark, data_dir, scale):
    folder = folder_of(data_dir, scale)

    def canon(rows):
        return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=repr)

    replayed = canon(stream_jobs.replay_window_means(spark, folder).collect())
    streamed = canon(stream_jobs.stream_report(spark, folder).collect())
    assert replayed == streamed


def test_model_roundtrip_predicts_alike(spark, data_dir, scale):
    folder = folder_of(data_dir, scale)
    (row,) = model_jobs.model_roundtrip(spark, folder).collect()
    (fit,) = model_jobs.fit_linear(spark, folder).collect()
    assert row.max_diff == 0.0
    assert row.slope == pytest.approx(fit.slope, rel=1e-9) and row.intercept == pytest.approx(fit.intercept, rel=1e-9)


def test_live_report_emits_only_closed_windows(spark, data_dir):
    folder = folder_of(data_dir, "sf0.01")

    def canon(rows):
        return {tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows}

    live = canon(stream_jobs.stream_report_live(spark, folder).collect())
    drained = canon(stream_jobs.stream_report(spark, folder).collect())
    assert live <= drained and len(live) > 0
