"""The mean-close report of the batch job.

The mean is unweighted over clean rows (distinct and complete), per asset,
unrounded. Its plan is a de-duplication shuffle on all five columns (which
spreads a hot asset or day over every reducer) and a hash aggregate of sum
and count per asset with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.schemas import ASSET, CLOSE, MEAN_CLOSE


def mean_close(df: DataFrame, key: str = ASSET, value: str = CLOSE) -> DataFrame:
    """Unweighted mean of ``value`` per ``key``, unrounded, as ``PrixCloture_Moyen``."""
    return df.groupBy(key).agg(F.avg(value).alias(MEAN_CLOSE))
