import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def docs(spark: SparkSession):
    """Make a documents table of texts; ids count from 0 unless given."""

    def make(texts, ids=None, **more):
        rows = [(i, t, "en", "made", len(t or "")) for i, t in zip(ids if ids is not None else range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make


@pytest.fixture
def folder_of(tmp_path):
    """Write a table as the documents of a new folder."""

    def write(table, name="documents"):
        table.write.mode("overwrite").parquet(f"{tmp_path}/tables/{name}.parquet")
        return f"{tmp_path}/tables"

    return write
