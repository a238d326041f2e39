"""The linear close-on-volume model: fit with MLlib, score with one expression.

``LinearModel.fit`` runs MLlib's ``LinearRegression`` (normal-equation
solver, intercept, no penalty) behind a ``VectorAssembler``. The normal
equations are summed in one distributed ``treeAggregate`` pass, so fitting
scales with the table. A constant feature gives slope 0 and the mean label
as intercept.

Scoring needs only the two coefficients, so ``score`` applies
``intercept + slope * volume`` as a built-in column expression: a narrow,
code-generated projection with no vector column and no shuffle, usable on
batch and streaming frames alike.

A saved model is a folder with the MLlib pipeline (when there is one) and
a one-row Parquet table of the coefficients, readable by any later job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.schemas import CLOSE, PREDICTED, VOLUME
from quoteflow.sources.tables import one_row

# The slope and intercept of the training recipe: close = 50 + 0.05 * volume.
RECIPE_SLOPE = 0.05
RECIPE_INTERCEPT = 50.0


@dataclass
class LinearModel:
    """A fitted (or given) line ``label = intercept + slope * feature``."""

    slope: float
    intercept: float
    feature: str = VOLUME
    label: str = CLOSE
    pipeline: PipelineModel | None = None

    @classmethod
    def recipe(cls) -> "LinearModel":
        """The model of the training recipe: ``50 + 0.05 * Volume``."""
        return cls(RECIPE_SLOPE, RECIPE_INTERCEPT)

    @classmethod
    def fit(cls, df: DataFrame, feature: str = VOLUME, label: str = CLOSE) -> "LinearModel":
        """Ordinary least squares of ``label`` on ``feature`` over all rows of ``df``."""
        # Taken about its mean, so that a mean far above the spread costs no digits.
        mean = df.agg(F.avg(F.col(feature).cast("double"))).first()[0] or 0.0
        centred = SQLTransformer(statement=f"SELECT *, `{feature}` - {mean!r}D AS _centred FROM __THIS__")
        assembler = VectorAssembler(inputCols=["_centred"], outputCol="_features", handleInvalid="error")
        regression = LinearRegression(
            featuresCol="_features", labelCol=label, predictionCol="prediction",
            solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
        )
        fitted = Pipeline(stages=[centred, assembler, regression]).fit(df.select(feature, label))
        lr = fitted.stages[-1]
        slope = float(lr.coefficients[0])
        return cls(slope, float(lr.intercept) - slope * mean, feature, label, fitted)

    def predict(self, feature: Column | None = None) -> Column:
        """The prediction as a column expression over ``feature`` (the model's feature column by default)."""
        x = F.col(self.feature) if feature is None else feature
        return F.lit(self.intercept) + F.lit(self.slope) * x.cast("double")

    def score(self, df: DataFrame, output: str = PREDICTED) -> DataFrame:
        """``df`` with the predicted close appended."""
        return df.withColumn(output, self.predict())

    # ---- storage -------------------------------------------------------
    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        """Write the model under ``path``; an existing model there is replaced only with ``overwrite``."""
        base = path.rstrip("/")
        coefficients = one_row(
            spark, (self.slope, self.intercept, self.feature, self.label),
            "slope double, intercept double, feature string, label string",
        )
        mode = "overwrite" if overwrite else "errorifexists"
        coefficients.write.mode(mode).parquet(f"{base}/coefficients")
        if self.pipeline is not None:
            writer = self.pipeline.write()
            (writer.overwrite() if overwrite else writer).save(f"{base}/pipeline")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """A model saved by ``save``, with its MLlib pipeline when one was saved."""
        base = path.rstrip("/")
        row = spark.read.parquet(f"{base}/coefficients").first()
        pipeline = None
        jvm_fs = spark.sparkContext._jvm.org.apache.hadoop.fs
        hadoop_path = jvm_fs.Path(f"{base}/pipeline")
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hadoop_path):
            pipeline = PipelineModel.load(f"{base}/pipeline")
        return cls(row["slope"], row["intercept"], row["feature"], row["label"], pipeline)
