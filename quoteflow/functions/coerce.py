"""Reading scoring-request bodies: JSON types and number coercion.

A request body is parsed once into a ``VARIANT`` (``try_parse_json``), which
keeps what ``from_json`` loses: whether a key is absent or JSON null, and
whether a value is a number, a string or a boolean. Duplicate keys are
allowed and the last one wins (``spark.sql.variant.allowDuplicateKeys``).

The three price fields follow the scoring endpoint's rule:

* absent                -> 0.0
* JSON number           -> its value
* ``true`` / ``false``  -> 1.0 / 0.0
* text                  -> the number it spells after trimming blanks: an
  optional sign, digits with single underscores between digits, an
  optional point and exponent, or ``nan``, ``inf``, ``infinity`` in any case
* JSON null, other text, arrays and objects -> null (the request is rejected)
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.json_text import is_one_value

_DIGITS = r"[0-9](?:_?[0-9])*"
_DECIMAL = rf"(?:{_DIGITS}\.(?:{_DIGITS})?|\.{_DIGITS}|{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
# Text a float parser accepts: sign, digits with single underscores, point, exponent, or a special value.
NUMBER_TEXT = rf"^[+-]?(?:{_DECIMAL}|(?i:nan|inf|infinity))\z"
# Text of a finite decimal number, as the entry form accepts it: no underscores, no specials.
FINITE_DECIMAL_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# The white space that a float parser skips around a number.
_SPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"

_NUMERIC_TYPE_NAME = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let a repeated JSON key parse, its last value winning, as request bodies need."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_body(body: Column) -> Column:
    """The body as a VARIANT, or null when it is not one valid JSON value."""
    return F.when(is_one_value(body), F.try_parse_json(body))


def json_type(v: Column) -> Column:
    """Upper-case JSON type name of a VARIANT (``OBJECT<...>``, ``STRING``, ``BIGINT``, ``VOID``...)."""
    return F.schema_of_variant(v)



def field(v: Column, key: str) -> Column:
    """The VARIANT at ``$.key``: SQL null when absent, a VARIANT null when JSON null."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def kind_of_type(t: Column) -> Column:
    """``absent``, ``null``, ``number``, ``boolean``, ``string`` or ``other`` from a field's type name."""
    return (
        F.when(t.isNull(), F.lit("absent"))
        .when(t == "VOID", F.lit("null"))
        .when(t.rlike(_NUMERIC_TYPE_NAME), F.lit("number"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "STRING", F.lit("string"))
        .otherwise(F.lit("other"))
    )



def field_string(v: Column, key: str) -> Column:
    """``$.key`` as text (null when absent or JSON null)."""
    return F.try_variant_get(v, f"$.{key}", "string")


def trimmed(text: Column) -> Column:
    """``text`` without leading and trailing white space."""
    return F.regexp_replace(text, rf"^{_SPACE}|{_SPACE}\z", "")


def text_to_number(text: Column) -> Column:
    """The double a float parser reads from ``text`` (after trimming), or null."""
    t = trimmed(text)
    lower = F.lower(F.regexp_replace(t, r"^\+", ""))
    return (
        F.when(~t.rlike(NUMBER_TEXT), F.lit(None).cast("double"))
        .when(lower.isin("nan", "-nan"), F.lit(float("nan")))
        .when(lower.isin("inf", "infinity"), F.lit(float("inf")))
        .when(lower.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .otherwise(F.regexp_replace(t, "_", "").try_cast("double"))
    )



def is_finite(c: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
