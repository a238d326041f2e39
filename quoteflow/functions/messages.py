"""Column steps for quote messages: bytes to text, text to fields, fields to time.

All of them are built-in expressions, usable on batch and streaming
DataFrames alike:

* ``decode_payload``: message bytes to UTF-8 text (null stays null).
* ``parse_json``: text to a struct with a fixed schema. Unknown keys are
  ignored; keys match exactly, so a miscased key is absent; an absent or
  mistyped field is null; text that is not a JSON object gives nulls.
* ``parse_event_time``: date text to a UTC timestamp by one or more
  patterns; the whole text must match one pattern and name a real instant,
  otherwise the time is null (never an error).
* ``quote_json``: a quote row to the JSON message the producers send, with
  every key present (null kept) and non-finite numbers as bare tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.functions.json_text import is_one_value, json_number, json_object, json_string
from quoteflow.schemas import DATE, QUOTE_MESSAGE

EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
# The stream's own pattern first, then a bare day read as midnight.
LENIENT_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")


def decode_payload(value: Column | str = "value") -> Column:
    """UTF-8 text of message bytes."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def parse_json(text: Column | str, schema: T.StructType = QUOTE_MESSAGE) -> Column:
    """A struct of ``schema`` fields read from JSON text (permissive)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(F.when(is_one_value(c), c).otherwise(F.when(c.isNotNull(), "")), schema, {"mode": "PERMISSIVE"})


_SYNTAX_ONLY = "_corrupt_record string"


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as a JSON object (not an array, scalar or broken text).

    The text is read with a schema that holds only the corrupt-record column:
    no field is converted, so only a syntax error or a root that is not an
    object marks the record. Non-finite number tokens (``NaN``) are accepted,
    as the message parser accepts them.
    """
    c = F.col(text) if isinstance(text, str) else text
    probe = F.from_json(c, _SYNTAX_ONLY, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    return F.coalesce(is_one_value(c) & probe.isNotNull() & probe["_corrupt_record"].isNull(), F.lit(False))



def parse_event_time(text: Column | str, patterns: tuple[str, ...] = (EVENT_TIME_PATTERN,)) -> Column:
    """UTC timestamp of ``text`` by the first matching pattern, else null."""
    c = F.col(text) if isinstance(text, str) else text
    tries = [F.try_to_timestamp(c, F.lit(p)) for p in patterns]
    return tries[0] if len(tries) == 1 else F.coalesce(*tries)


def quote_json(fields: list[tuple[str, Column, str]]) -> Column:
    """JSON object text from (key, column, kind) with kind ``string``, ``number`` or ``date``."""
    encoded = []
    for key, col, kind in fields:
        if kind == "number":
            encoded.append((key, json_number(col)))
        elif kind == "date":
            encoded.append((key, json_string(F.date_format(col, "yyyy-MM-dd"))))
        else:
            encoded.append((key, json_string(col)))
    return json_object(encoded)


def quote_message_json(df: DataFrame, extra_numbers: list[str] | None = None) -> Column:
    """The quote producer's message for a quote row: five keys (plus extra numbers), nulls kept."""
    fields: list[tuple[str, Column, str]] = []
    types = dict(df.dtypes)
    for name in [DATE, "Cryptomonnaie", "PrixOuverture", "PrixCloture", "Volume"] + (extra_numbers or []):
        if name == DATE:
            kind = "date" if types[name] == "date" else "string"
        elif name == "Cryptomonnaie":
            kind = "string"
        else:
            kind = "number"
        fields.append((name, F.col(name), kind))
    return quote_json(fields)
