"""Event-time windows over quote messages, batch and streaming.

``parse_quotes`` turns topic records into quote fields and an event time:
bytes to UTF-8 text, JSON to the fixed message schema (32-bit floats, as
the stream reads them), date text to a UTC timestamp by the stream's one
pattern. ``tumbling_mean`` is the mean close per asset in epoch-aligned,
half-open windows; the same function serves a static table (every window,
however late its rows) and a watermarked stream (each window once, when
closed). A null event time drops the row; a null asset is its own group.
The mean of a window is over its non-null closes, NaN when one is NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.functions.json_text import json_number, json_string
from quoteflow.functions.messages import (
    EVENT_TIME_PATTERN,
    decode_payload,
    is_json_object,
    parse_event_time,
    parse_json,
)
from quoteflow.schemas import ASSET, CLOSE, DATE, MEAN_CLOSE, QUOTE_MESSAGE

WINDOW = "10 minutes"


def parse_quotes(records: DataFrame, schema: T.StructType = QUOTE_MESSAGE, keep: list[str] | None = None,
                 patterns: tuple[str, ...] = (EVENT_TIME_PATTERN,)) -> DataFrame:
    """Topic records to ``keep`` + ``json_string``, the message fields and ``event_time``."""
    keep = ["offset"] if keep is None else keep
    text = records.select(*[F.col(c) for c in keep], decode_payload("value").alias("json_string"))
    parsed = text.select("*", parse_json("json_string", schema).alias("_m"))
    fields = [_number_or_null(f.name, f.dataType) if isinstance(f.dataType, (T.FloatType, T.DoubleType))
              else F.col(f"_m.{f.name}").alias(f.name) for f in schema.fields]
    timed = parsed.select(*[F.col(c) for c in keep], "json_string", *fields).withColumn(
        "event_time", parse_event_time(F.col(DATE), patterns)
    )
    # Parse counts, reported as observed metrics. The observation also keeps
    # later filters on parsed fields from being pushed below the parse, which
    # would parse every payload a second time inside the filter.
    return timed.observe(
        "quote_parse",
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("event_time").isNull()).alias("untimed"),
    )


def window_end_of(time_col: str, seconds: int = 600) -> F.Column:
    """End of the epoch-aligned window of ``seconds`` holding ``time_col`` (null stays null).

    Plain arithmetic, unlike ``window()``, which also filters out rows
    without a time.
    """
    micros = seconds * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(F.col(time_col)) / F.lit(micros)) + 1) * F.lit(micros))


def _number_or_null(name: str, data_type: T.DataType) -> F.Column:
    """A price field, null when its value was quoted text.

    The JSON reader turns the quoted words "NaN" and "Infinity" into numbers;
    a quoted value is text, not a number. Only a non-finite value can have
    come from such text, so the raw text is searched only for those (the
    conjunction stops at its first false term).
    """
    value = F.col(f"_m.{name}")
    non_finite = F.isnan(value) | (F.abs(value) == float("inf"))
    quoted = F.col("json_string").rlike(rf'"{name}"\s*:\s*"')
    return F.when(non_finite & quoted, F.lit(None).cast(data_type)).otherwise(value).alias(name)


def tumbling_mean(events: DataFrame, size: str = WINDOW, time_col: str = "event_time",
                  key: str = ASSET, value: str = CLOSE) -> DataFrame:
    """Mean ``value`` per ``key`` and epoch-aligned window of ``size`` (rows without time dropped)."""
    return events.groupBy(F.col(key), F.window(time_col, size).alias("window")).agg(
        F.avg(value).alias(MEAN_CLOSE)
    )


def flatten_window(df: DataFrame) -> DataFrame:
    """``window`` struct to ``window_start`` and ``window_end`` columns."""
    others = [c for c in df.columns if c != "window"]
    cols = []
    for c in others:
        cols.append(F.col(c))
        if c == ASSET:
            cols += [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]
    return df.select(*cols)


def window_mean_json(df: DataFrame) -> F.Column:
    """The result-topic message of a window mean: asset, nested window, mean; null fields left out.

    Bounds are ISO-8601 UTC with milliseconds; a NaN mean is the bare token ``NaN``.
    """
    iso = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
    start = F.date_format(F.col("window.start"), iso)
    end = F.date_format(F.col("window.end"), iso)
    window = F.concat(F.lit('"window":{"start":'), json_string(start), F.lit(',"end":'), json_string(end), F.lit("}"))
    asset = F.when(F.col(ASSET).isNotNull(), F.concat(F.lit(f'"{ASSET}":'), json_string(F.col(ASSET))))
    mean = F.when(F.col(MEAN_CLOSE).isNotNull(), F.concat(F.lit(f'"{MEAN_CLOSE}":'), json_number(F.col(MEAN_CLOSE))))
    return F.concat(F.lit("{"), F.concat_ws(",", asset, window, mean), F.lit("}"))


def quarantine_reason(df: DataFrame) -> F.Column:
    """Why a parsed record can never enter a window: ``not_json``, ``bad_time`` or null."""
    return F.when(~is_json_object(F.col("json_string")), F.lit("not_json")).when(
        F.col("event_time").isNull(), F.lit("bad_time")
    )
