"""Report writers: CSV and Parquet folders, and single-part exports.

CSV is written and read back without trimming: Spark's CSV writer trims
leading and trailing blanks by default, which would change asset names
such as " Bitcoin". Strings holding commas or quotes are quoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep every cell as it is.
CSV_EXACT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# Spark writes a null as an empty cell and an empty string as "". On reading,
# the default null marker (the empty string) would turn both into null; an
# unmatchable marker keeps "" as the empty string while empty cells stay null.
ROUND_TRIP_NULL = "\u0000"


def _has_split_rows(spark: SparkSession, path: str, **options: str) -> bool:
    """True if a row of the CSV files may be more than one line: a line ends within quotes, has a
    carriage return or is blank."""
    value = F.col("value")
    unescaped = F.regexp_replace(value, r"\\.", "")
    quotes = F.length(unescaped) - F.length(F.replace(unescaped, F.lit('"')))
    split = (quotes % 2 == 1) | value.contains("\r") | ~value.rlike(r"[^\x00-\x20]")
    lines = spark.read.options(**options).option("lineSep", "\n").text(path)
    return bool(lines.agg(F.bool_or(split)).first()[0])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = False, **options: str) -> DataFrame:
    """CSV written by these sinks, read back with ``schema``: cells untrimmed, "" kept apart from null,
    line breaks inside quotes kept.

    A file is read by many tasks, unless cells with line breaks make it impossible to tell where a row begins."""
    split_rows = _has_split_rows(spark, path, **options)
    reader = (
        spark.read.schema(schema).options(**CSV_EXACT).option("header", str(header).lower())
        .option("nullValue", ROUND_TRIP_NULL).option("multiLine", str(split_rows).lower())
    )
    return reader.options(**options).csv(path)


def csv_sink(df: DataFrame, path: str, header: bool = True) -> None:
    """Replace ``path`` with CSV part files (header line in each part by default)."""
    df.write.mode("overwrite").options(**CSV_EXACT).option("header", str(header).lower()).csv(path)


def parquet_sink(df: DataFrame, path: str) -> None:
    """Replace ``path`` with unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(path)


def single_file_export(df: DataFrame, path: str, files: int | None = 1, header: bool = False) -> None:
    """Replace ``path`` with headerless CSV in exactly ``files`` part files.

    ``repartition(files)`` keeps the upstream work parallel and only the
    final write narrow (``coalesce`` would pull the whole computation into
    ``files`` tasks). ``files=None`` keeps the write parallel. Rows are
    sorted before, as alike neighbours take less room on the way there.
    """
    out = df if files is None else df.sortWithinPartitions(*sorted(df.columns)).repartition(files)
    out.write.mode("overwrite").options(**CSV_EXACT).option("header", str(header).lower()).csv(path)
