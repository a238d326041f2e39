"""Holdout metrics in one aggregation pass.

``mse`` is the mean squared residual; ``r2`` is ``1 - SSres/SStot`` with
``SStot`` the squared deviations of the actual values from their mean (not
the squared correlation, which ``regr_r2`` would give). When every actual
value is equal, ``SStot`` is 0 and ``r2`` is 1.0 for a perfect fit and 0.0
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.schemas import CLOSE


def metric_columns(actual: Column, predicted: Column, keep: Column | None = None) -> list[Column]:
    """Aggregate expressions for ``mse`` and ``r2`` over rows where ``keep`` holds."""
    if keep is not None:
        actual = F.when(keep, actual)
        predicted = F.when(keep, predicted)
    residual2 = F.pow(actual - predicted, 2)
    n = F.count(actual)
    ss_res = F.sum(residual2)
    ss_tot = F.var_pop(actual) * n
    mse = (ss_res / n).alias("mse")
    r2 = (
        F.when(ss_tot == 0, F.when(ss_res == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - ss_res / ss_tot)
        .alias("r2")
    )
    return [mse, r2]


def holdout_metrics(df: DataFrame, label: str = CLOSE, prediction: str = "prediction") -> DataFrame:
    """One row: ``mse`` and ``r2`` of ``prediction`` against ``label``."""
    return df.agg(*metric_columns(F.col(label), F.col(prediction)))
