"""JSON text built from columns with built-in expressions.

``to_json`` leaves null fields out (or writes them only on request) and
spells NaN as the string ``"NaN"``. Quote messages must keep null fields
and carry NaN and infinities as the bare tokens ``NaN``, ``Infinity`` and
``-Infinity``, which JSON readers with non-finite support read back as
numbers. These helpers assemble such objects with ``concat`` so the work
stays in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(c: Column) -> Column:
    """A JSON string literal for ``c`` (escaped by ``to_json``), or ``null``."""
    wrapped = F.to_json(F.struct(c.cast("string").alias("v")))
    literal = F.substring(wrapped, F.lit(6), F.length(wrapped) - 6)
    return F.when(c.isNull(), F.lit("null")).otherwise(literal)


def json_number(c: Column) -> Column:
    """A JSON number for ``c``; NaN and infinities as bare tokens; ``null`` when null."""
    return F.when(c.isNull(), F.lit("null")).otherwise(c.cast("double").cast("string"))


def json_object(fields: list[tuple[str, Column]]) -> Column:
    """``{"k1":v1,"k2":v2,...}`` from (key, already-encoded JSON value) pairs, in order."""
    parts: list[Column] = [F.lit("{")]
    for i, (key, value) in enumerate(fields):
        prefix = ("," if i else "") + f'"{key}":'
        parts.extend([F.lit(prefix), value])
    parts.append(F.lit("}"))
    return F.concat(*parts)


_FLAT_OBJECT = r'^\s*+\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+\}\s*+\z'


def is_one_value(text: Column) -> Column:
    """Whether nothing but blanks follows the first JSON value of a text.

    Spark's JSON parsers stop after that value and ignore the rest. One look at a flat
    object settles it; other texts must fill exactly one place of an array.
    """
    finite = F.regexp_replace(text, r"-?\b(?:NaN|Infinity)\b", "0")
    alone = F.json_array_length(F.concat(F.lit("["), finite, F.lit(",0]"))) == 2
    return F.when(text.rlike(_FLAT_OBJECT), F.lit(True)).otherwise(F.coalesce(alone, F.lit(False)))
