"""Places of pattern matches in text columns, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:int,stop:int,value:string>>"


def with_matches(table: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add a column of SPANs for each kind: the leftmost non-overlapping matches of its
    pattern, with start and stop in code points (stop excluded) and the matched value.

    The texts between matches give the places. They are cut only where there is a match,
    and each step is a projection of its own, so that no pattern runs more often."""
    table = table.withColumns({f"{kind}_found": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in patterns.items()})
    table = table.withColumns({f"{kind}_between": F.when(F.size(f"{kind}_found") > 0, F.split(text, pattern, -1)) for kind, pattern in patterns.items()})
    return table.withColumns({kind: _placed(kind) for kind in patterns}).drop(*(f"{kind}_{x}" for kind in patterns for x in ("found", "between")))


def _placed(kind: str) -> Column:
    found, between = F.col(f"{kind}_found"), F.col(f"{kind}_between")
    items = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda x, y: F.struct(x.alias("value"), F.length(y).alias("before")))
    none = F.array().cast(SPAN)

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + item["before"]
        stop = start + F.length(item["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), item["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).cast(SPAN).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(items, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]).otherwise(none)


def masked(text: Column, spans: Column, by: str) -> Column:
    """The text with each span replaced; spans are sorted by start and may overlap."""

    def add(state: Column, span: Column) -> Column:
        start = F.greatest(state["at"], span["start"])
        more = F.when(span["start"] >= state["at"], F.concat(F.substring(text, state["at"] + 1, start - state["at"]), F.lit(by))).otherwise("")
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"), F.concat(state["out"], more).alias("out"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def listed(spans: Column) -> Column:
    """Spans as kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def in_order(spans: Column, kinds: tuple[str, ...], kind_first: bool = False) -> Column:
    """Spans sorted by start and then kind, or by kind and then start; kinds in the order given."""

    def keyed(x: Column) -> Column:
        rank = F.array_position(F.array(*map(F.lit, kinds)), x["kind"]).cast("int")
        first, second = (rank, x["start"]) if kind_first else (x["start"], rank)
        return F.struct(first.alias("first"), second.alias("second"), x.alias("span"))

    return F.transform(F.array_sort(F.transform(spans, keyed)), lambda x: x["span"])


def apart(spans: Column, taken: Column) -> Column:
    """The spans that overlap none of those taken."""
    return F.filter(spans, lambda x: ~F.exists(taken, lambda y: (x["start"] < y["stop"]) & (y["start"] < x["stop"])))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")
