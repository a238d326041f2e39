"""A model updated file by file equals one fit over all files so far."""

import datetime as dt
import math

import numpy as np

from quoteflow.model.linear import LinearModel
from quoteflow.schemas import QUOTE
from quoteflow.streaming.model_upkeep import ModelUpkeep, current_model, read_history, start_model_upkeep


def quotes(*points):
    """Made-up quotes of (volume, close)."""
    return [(None, "A", None, y, x) for x, y in points]


def test_each_run_equals_one_fit_so_far(spark, scratch):
    noise = np.random.default_rng(2).normal(size=60)
    far = [(1e9 + i, 50 + 0.05 * i + float(noise[i])) for i in range(60)]
    files = [quotes((1.0, None), (math.nan, 2.0), (math.inf, 1.0)), quotes((7.0, 3.0), (7.0, 5.0)), quotes(*far[:20]), [], quotes(*far[20:], (None, 1.0))]
    seen, expected, line = [], [], None
    for i, file in enumerate(files):
        at = dt.datetime(2025, 3, 1, 12) + dt.timedelta(minutes=15 * i)
        spark.createDataFrame(file, QUOTE).coalesce(1).write.mode("append").parquet(f"{scratch}/watched")
        start_model_upkeep(spark, f"{scratch}/watched", f"{scratch}/out", f"{scratch}/checkpoint", at).awaitTermination()
        new = [(r[4], r[3]) for r in file if r[3] is not None and r[4] is not None and math.isfinite(r[4])]
        seen += new
        if file:
            mse = sum((y - line[1] - line[0] * x) ** 2 for x, y in new) / len(new) if line and new else None
            if seen:
                fit = LinearModel.fit(spark.createDataFrame(seen, "Volume double, PrixCloture double"))
                line = fit.slope, fit.intercept
            expected.append((at, len(new), len(seen), *(line or (None, None)), mse))
    found = [tuple(r) for r in read_history(spark, f"{scratch}/out").orderBy("run_at").collect()]
    near = lambda a, b: a == b or isinstance(a, float) and math.isclose(a, b, rel_tol=1e-6)
    assert len(found) == len(expected) and all(near(a, b) for f, e in zip(found, expected) for a, b in zip(f, e)), (found, expected)
    assert near(current_model(spark, f"{scratch}/out").slope, line[0])
    # A replay of the last batch, later, gives what it gave before.
    last = spark.createDataFrame(files[-1], QUOTE)
    batch = max(ModelUpkeep(f"{scratch}/out").history.batches(spark))
    ModelUpkeep(f"{scratch}/out", dt.datetime(2026, 1, 1))(last, batch)
    assert [tuple(r)[:3] for r in read_history(spark, f"{scratch}/out").orderBy("run_at").collect()] == [f[:3] for f in found]
    assert current_model(spark, f"{scratch}/none") is None
