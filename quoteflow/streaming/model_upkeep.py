"""The price model, kept current as quote files land, and tested on what it hasn't seen.

A least-squares line follows from six numbers: the count, both means, the spread of the volumes,
their covariation with the closes, and whether the volumes differ at all. Each run takes those of
its new rows, merges them with the stored ones, and so never reads an earlier file again. In the
same pass it measures the error of the model before it on the new rows.

The stored numbers and the time of a run belong to its micro-batch, so a replay changes nothing.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.model.linear import LinearModel
from quoteflow.schemas import CLOSE, QUOTE, VOLUME
from quoteflow.session import run_together
from quoteflow.sources import fs
from quoteflow.sources.batch_state import BatchState
from quoteflow.sources.tables import one_row

HISTORY = "run_at timestamp, new_rows bigint, total_rows bigint, slope double, intercept double, mse_before double"


class Moments(NamedTuple):
    """What a least-squares line of y on x needs to know of its points."""

    rows: int = 0
    x: float = 0.0
    y: float = 0.0
    xx: float = 0.0
    xy: float = 0.0
    low: float | None = None
    high: float | None = None

    def merged(self, other: "Moments") -> "Moments":
        """The moments of both sets of points together."""
        if not self.rows or not other.rows:
            return self if self.rows else other
        rows, dx, dy = self.rows + other.rows, other.x - self.x, other.y - self.y
        share = other.rows / rows
        return Moments(
            rows, self.x + dx * share, self.y + dy * share,
            self.xx + other.xx + dx * dx * self.rows * share, self.xy + other.xy + dx * dy * self.rows * share,
            min(self.low, other.low), max(self.high, other.high),
        )

    def model(self) -> LinearModel | None:
        """The line through the points; a flat one if all x are equal, none without points."""
        if not self.rows:
            return None
        slope = self.xy / self.xx if self.low < self.high and self.xx > 0 else 0.0
        return LinearModel(slope, self.y - slope * self.x)


MOMENTS = "rows bigint, x double, y double, xx double, xy double, low double, high double"


class ModelUpkeep:
    """The per-batch function of the upkeep (pass it to ``foreachBatch``)."""

    def __init__(self, out: str, run_at: dt.datetime | None = None):
        self.out, self.run_at = out.rstrip("/"), run_at
        self.moments = BatchState(f"{self.out}/state/moments", MOMENTS)
        self.history = BatchState(f"{self.out}/history", HISTORY)

    def _time_of(self, spark: SparkSession, batch_id: int) -> dt.datetime:
        """When the batch first ran."""
        path = f"{self.out}/state/times/{batch_id}"
        recorded = fs.read_text(spark, path)
        if not recorded:
            recorded = (self.run_at or dt.datetime.now(dt.timezone.utc)).isoformat()
            fs.write_text(spark, path, recorded)
        return dt.datetime.fromisoformat(recorded.strip())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark, at = batch.sparkSession, self._time_of(batch.sparkSession, batch_id)
        known = Moments(*(self.moments.before(spark, batch_id).first() or ()))
        model = known.model()
        x, y, n = F.col(VOLUME), F.col(CLOSE), F.count(F.lit(1))
        finite = lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))
        error = F.avg(F.pow(y - model.predict(), 2)) if model else F.lit(None).cast("double")
        *new, mse = batch.where(finite(x) & finite(y)).agg(
            n, F.avg(x), F.avg(y), n * F.var_pop(x), n * F.covar_pop(x, y), F.min(x), F.max(x), error
        ).first()
        total = known.merged(Moments(*new))
        model = total.model()
        line = (model.slope, model.intercept) if model else (None, None)
        steps = [
            lambda: self.moments.write(one_row(spark, total, MOMENTS), batch_id),
            lambda: self.history.write(one_row(spark, (at, new[0], total.rows, *line, mse), HISTORY), batch_id),
        ]
        if model:
            steps.append(lambda: model.save(spark, f"{self.out}/models/{batch_id}", overwrite=True))
        run_together(spark, *steps)


def start_model_upkeep(spark: SparkSession, watched: str, out: str, checkpoint: str, run_at: dt.datetime | None = None,
                       fmt: str = "parquet", **source_options: str) -> StreamingQuery:
    """Take in the files that have landed since the last run, update the model, and stop.

    ``run_at`` is the time the run is reported under, now unless given. Schedule it every 15 minutes."""
    fs.ensure_folder(spark, watched)
    fs.require_outside(spark, watched, out=out, checkpoint=checkpoint)
    files = spark.readStream.schema(QUOTE).format(fmt).options(**source_options).load(watched)
    writer = files.writeStream.foreachBatch(ModelUpkeep(out, run_at)).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def read_history(spark: SparkSession, out: str) -> DataFrame:
    """One row per run that found rows: its rows, the model after it, and the error of the one before on them."""
    history = ModelUpkeep(out).history
    return history.read(spark, history.batches(spark))


def current_model(spark: SparkSession, out: str) -> LinearModel | None:
    """The newest saved model, as the scoring job takes it; none before the first."""
    models = f"{out.rstrip('/')}/models"
    saved = sorted(map(int, fs.list_names(spark, models)), reverse=True)
    newest = next((b for b in saved if fs.exists(spark, f"{models}/{b}/coefficients/_SUCCESS")), None)
    return None if newest is None else LinearModel.load(spark, f"{models}/{newest}")
