"""Validation, coercion and routing of price-prediction requests.

``normalize_requests`` turns raw bodies into the five quote fields plus the
parse facts the routing needs; ``route_requests`` adds the error code (the
first that applies, null when the request is accepted). Valid and rejected
rows are two complementary filters of one frame, so together they hold
every request exactly once.

The work is staged in projections: the body is parsed once into a VARIANT,
then each field's JSON type is taken once, then the numbers are coerced
from those columns. Each stage stays small enough for whole-stage code
generation, and no stage shuffles, so the same steps run on batch and
streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import coerce
from quoteflow.schemas import ASSET, DATE, PRICE_COLUMNS, VOLUME

MALFORMED = "malformed_json"
INVALID_NUMBER = "invalid_number"
NON_FINITE = "non_finite_feature"
MISSING_FIELD = "missing_field"
INVALID_DATE = "invalid_date"

_FIELDS = [DATE, ASSET] + PRICE_COLUMNS


def _kind(name: str) -> str:
    return f"_kind_{name}"


def _text(name: str) -> str:
    return f"_text_{name}"


def parse_fields(df: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns, the parsed body ``_v``, and per field its JSON kind and text."""
    keep = keep if keep is not None else list(df.columns)
    parsed = df.select(*[F.col(c) for c in keep], coerce.parse_body(F.col(body)).alias("_v"))
    v = F.col("_v")
    typed = parsed.select(
        "*",
        coerce.json_type(v).alias("_type"),
        *[coerce.json_type(coerce.field(v, name)).alias(f"_type_{name}") for name in _FIELDS],
        *[coerce.field_string(v, name).alias(_text(name)) for name in _FIELDS],
    )
    return typed.select(
        *[F.col(c) for c in keep], "_v",
        F.coalesce(F.col("_type").startswith("OBJECT"), F.lit(False)).alias("_object"),
        *[coerce.kind_of_type(F.col(f"_type_{name}")).alias(_kind(name)) for name in _FIELDS],
        *[F.col(_text(name)) for name in _FIELDS],
    )


def _coerced(name: str) -> Column:
    kind, text = F.col(_kind(name)), F.col(_text(name))
    return (
        F.when(kind == "absent", F.lit(0.0))
        .when(kind == "number", F.try_variant_get(F.col("_v"), f"$.{name}", "double"))
        .when(kind == "boolean", F.when(text == "true", F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(kind == "string", coerce.text_to_number(text))
        .otherwise(F.lit(None).cast("double"))
    )


def form_error() -> Column:
    """The entry form's stricter rule over ``parse_fields`` columns: an error code, or null."""
    missing = F.lit(False)
    for name in _FIELDS:
        kind, text = F.col(_kind(name)), F.col(_text(name))
        missing = missing | kind.isin("absent", "null") | ((kind == "string") & (coerce.trimmed(text) == ""))
    date_text = F.col(_text(DATE))
    good_date = (
        (F.col(_kind(DATE)) == "string")
        & date_text.rlike(coerce.ISO_DAY)
        & F.try_to_date(date_text, "yyyy-MM-dd").isNotNull()
    )
    bad_number = F.lit(False)
    for name in PRICE_COLUMNS:
        kind, text = F.col(_kind(name)), F.col(_text(name))
        text_ok = (kind == "string") & coerce.trimmed(text).rlike(coerce.FINITE_DECIMAL_TEXT)
        bad_number = bad_number | ~((kind == "number") | text_ok)
    return (
        F.when(~F.col("_object"), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(~good_date, F.lit(INVALID_DATE))
        .when(bad_number, F.lit(INVALID_NUMBER))
        .when(~coerce.is_finite(_coerced(VOLUME)), F.lit(NON_FINITE))
    )


def normalize_requests(df: DataFrame, body: str = "body", keep: list[str] | None = None,
                       strict: bool = False) -> DataFrame:
    """Each request with ``_object`` (body is a JSON object), the five fields and ``_bad_number``.

    With ``strict`` a ``_form_error`` column carries the entry form's verdict too.
    """
    keep = keep if keep is not None else list(df.columns)
    typed = parse_fields(df, body, keep)
    extra = [form_error().alias("_form_error")] if strict else []
    numbers = typed.select(
        *[F.col(c) for c in keep],
        "_object",
        F.col(_text(DATE)).alias(DATE),
        F.col(_text(ASSET)).alias(ASSET),
        *[_coerced(name).alias(name) for name in PRICE_COLUMNS],
        *[F.col(_kind(name)) for name in PRICE_COLUMNS],
        *extra,
    )
    bad = F.lit(False)
    for name in PRICE_COLUMNS:
        bad = bad | ((F.col(_kind(name)) != "absent") & F.col(name).isNull())
    normalized = numbers.select(
        *[F.col(c) for c in keep], "_object", DATE, ASSET, *PRICE_COLUMNS, bad.alias("_bad_number"),
        *([F.col("_form_error")] if strict else []),
    )
    # Parse counts as observed metrics; the observation also stops filters on
    # these columns from being inlined below the parse.
    return normalized.observe(
        "request_parse",
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("_object")).alias("not_objects"),
    )


def error_code() -> Column:
    """The first error that applies to a normalized request, or null."""
    return (
        F.when(~F.col("_object"), F.lit(MALFORMED))
        .when(F.col("_bad_number"), F.lit(INVALID_NUMBER))
        .when(~coerce.is_finite(F.col(VOLUME)), F.lit(NON_FINITE))
    )


def route_requests(df: DataFrame, body: str = "body", strict: bool = False) -> DataFrame:
    """Normalized requests with an ``error`` column (null for accepted requests).

    With ``strict`` the entry form's rule applies first: a request it rejects
    carries the form's error code. Both rules read the same parsed fields, in
    the same pass.
    """
    normalized = normalize_requests(df, body, strict=strict)
    error = F.coalesce(F.col("_form_error"), error_code()) if strict else error_code()
    routed = normalized.withColumn("error", error)
    if strict:
        routed = routed.drop("_form_error")
    # Accepted and rejected counts as observed metrics. The observation also
    # keeps filters on ``error`` from being inlined below the coercion steps.
    return routed.observe(
        "request_routing",
        F.count_if(F.col("error").isNull()).alias("accepted"),
        F.count_if(F.col("error").isNotNull()).alias("rejected"),
    )


def form_errors(df: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """The entry form's stricter rule: ``keep`` columns and ``error`` (null when the request passes)."""
    keep = keep if keep is not None else list(df.columns)
    typed = parse_fields(df, body, keep)
    return typed.select(*[F.col(c) for c in keep], form_error().alias("error"))
