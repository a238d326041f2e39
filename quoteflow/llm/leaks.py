"""Find benchmark items inside documents, also with other numbers, names or units.

Words become templates: numbers, names and units turn into typed placeholders. Documents
and items are joined on the hashes of template windows. Within one alignment of a document
and an item, each value of the item should stand for one value of the document and the other
way round. Windows that hold a value for which this fails don't count; the others do. Where
an item's value is kept in one place and changed in another, only the changed place fails.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import symbols
from quoteflow.llm.repeats import bitmap, is_set
from quoteflow.llm.storage import checkpointed

WINDOW = 8
LEAST_LITERALS = 4
ENOUGH_WINDOWS = 13
ENOUGH_SHARE = 0.5
BITMAP_BITS = 26
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees meter meters metre metres kilometer kilometers volt volts watt watts"
)
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 12, 13))
_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES < 58)
_UPPER = (_BYTES >= 65) & (_BYTES < 91)
_CORE = _DIGIT | _UPPER | (_BYTES >= 97) & (_BYTES < 123) | (_BYTES >= 128)
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_STOPS = np.isin(_BYTES, np.frombuffer(b".!?:", np.uint8))


def _unit_codes() -> np.ndarray:
    return symbols.words(symbols.texts(pa.array([UNITS]))).code


def templates(rows: symbols.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, template code and value of each word that has a letter or digit. A number
    starts with a digit; a name starts with a capital inside a sentence and goes on in
    small letters; punctuation around a word and its case don't matter."""
    found = symbols.words(rows)
    core = np.flatnonzero(_CORE[rows.data])
    first, last = np.searchsorted(core, found.start), np.searchsorted(core, found.end) - 1
    stop = np.ones(len(found.row), bool)
    stop[1:] = (found.row[1:] != found.row[:-1]) | _STOPS[rows.data[found.end[:-1] - 1]]
    some = last >= first
    row, start, end, stop = found.row[some], core[first[some]], core[last[some]] + 1, stop[some]
    value = symbols.run_codes(symbols.prefix_sums(symbols.byte_codes(_LOWER[rows.data])), start, end)
    head, second = rows.data[start], rows.data[np.minimum(start + 1, end - 1)]
    name = _UPPER[head] & ~_UPPER[second] & (end - start > 1) & ~stop
    code = np.where(name, _NAME, np.where(np.isin(value, _unit_codes()), _UNIT, value))
    return row, np.where(_DIGIT[head], _NUMBER, code), value


def _windows(key: str, marked=None) -> Callable:
    """Rows of key, text_key, at, code and the window's values (0 for literal words)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in symbols.slices(batches, "text"):
            row, code, value = templates(part)
            windows = symbols.gram_codes(symbols.prefix_sums(symbols.mixed(code)), WINDOW)
            slot = code <= _UNIT
            filled = np.append(0, np.cumsum(slot))
            at = np.flatnonzero((row[: len(windows)] == row[WINDOW - 1 :]) & (filled[WINDOW:] - filled[:-WINDOW] <= WINDOW - LEAST_LITERALS)) if len(windows) else np.zeros(0, np.int64)
            if marked is not None:
                at = at[is_set(marked.value, windows[at] >> np.uint64(64 - BITMAP_BITS))]
            owner = row[at]
            values = np.where(slot, value | np.uint64(1), 0).view(np.int64)[at[:, None] + np.arange(WINDOW)].ravel()
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * WINDOW), pa.array(values))
            indices = pa.array(owner)
            yield pa.RecordBatch.from_arrays([batch.column(key).take(indices), batch.column("text_key").take(indices), pa.array(at - np.searchsorted(row, owner)), pa.array(windows[at].view(np.int64)), values], [key, "text_key", "at", "code", "values"])

    return rows


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of each item and one hash of them all."""
    for batch, part in symbols.slices(batches, "text"):
        row, _, value = templates(part)
        bounds = symbols.ends_of(row, batch.num_rows)
        codes = symbols.run_codes(symbols.prefix_sums(symbols.mixed(value)), bounds[:-1], bounds[1:])
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), batch.column("text_key"), pa.array(np.diff(bounds)), pa.array(codes.view(np.int64))], ["item_id", "text_key", "size", "code"])


def _runs(sizes: list[int], marked) -> Callable:
    """Marked hashes of the runs of some sizes in each document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in symbols.slices(batches, "text"):
            row, _, value = templates(part)
            sums = symbols.prefix_sums(symbols.mixed(value))
            for size in sizes:
                codes = symbols.gram_codes(sums, size)
                at = np.flatnonzero(is_set(marked.value, codes >> np.uint64(64 - BITMAP_BITS)))
                at = at[row[at] == row[at + size - 1]]
                owner = pa.array(row[at])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(owner), batch.column("text_key").take(owner), pa.array(codes[at].view(np.int64))], ["doc_id", "text_key", "code"])

    return rows


def _marked(codes: DataFrame):
    """A bitmap of the beginnings of hashes, sent to every executor."""
    return codes.sparkSession.sparkContext.broadcast(bitmap(codes.select(F.shiftrightunsigned("code", 64 - BITMAP_BITS)), BITMAP_BITS))


def _whole_items(texts: DataFrame, items: DataFrame, sized: DataFrame) -> DataFrame | None:
    """Items that have no template window, found word for word; None if every item has one."""
    whole = items.mapInArrow(_whole, "item_id long, text_key long, size long, code long").where(F.col("size") >= LEAST_LITERALS)
    whole = checkpointed(whole.join(sized.select(F.col("item_key").alias("text_key")).distinct(), "text_key", "left_anti"))
    sizes = [row["size"] for row in whole.select("size").distinct().collect()]
    if not sizes:
        return None
    found = texts.mapInArrow(_runs(sizes, _marked(whole)), "doc_id long, text_key long, code long").distinct()
    one = F.lit(1).cast("long")
    return found.join(whole.select("code", "item_id").distinct(), "code").select("doc_id", "text_key", "item_id", one.alias("n_windows"), one.alias("n_item_windows"), F.lit(True).alias("exact"))


def _keyed(table: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return table.select(F.col(id_col).cast("long").alias(name), text.alias("text"), F.xxhash64(text).alias("text_key"))


def _is_mixed(slot: Column) -> Column:
    """Whether a value of the document stands for several of the item, or a changed value of
    the item became several in the document."""
    item, own = slot["item_values"], slot["values"]
    merged = F.exists("slots", lambda x: (x["values"] == own) & (x["item_values"] != item))
    return merged | (item != own) & F.exists("slots", lambda x: (x["item_values"] == item) & (x["values"] != own))


def leaked_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """A row for each document and benchmark item found in it: doc_id, text_key, item_id,
    n_windows (template windows found), n_item_windows and exact (no value was changed).

    An item counts as found with half of its windows, or 13 of them. An item under 8 words, or
    without 4 literal words in a row of 8, has no window; it is found as a whole, by its exact words
    (case and punctuation aside), and counts as one window. Items under 4 words say too little to
    tell a leak from ordinary text and are not looked for. Null texts hold nothing. Rows without an
    id are matched like others; repeated rows give one result. Other columns are ignored."""
    shape = "{} long, text_key long, at long, code long, values array<long>"
    texts, whole_items = _keyed(docs, id_col, text_col, "doc_id"), _keyed(items, item_col, text_col, "item_id").distinct()
    items = whole_items.mapInArrow(_windows("item_id"), shape.format("item_id")).withColumnsRenamed({"text_key": "item_key", "at": "item_at", "values": "item_values"})
    sizes = items.groupBy("item_id", "item_key").agg(F.count("*").alias("n_item_windows"))
    found = texts.mapInArrow(_windows("doc_id", _marked(items)), shape.format("doc_id"))
    pairs = found.join(items, "code").withColumn("shift", F.col("at") - F.col("item_at"))
    slots = F.filter(F.arrays_zip("item_values", "values"), lambda x: x["item_values"] != 0)
    owner = ["doc_id", "text_key", "item_id", "item_key"]
    aligned = pairs.groupBy(*owner, "shift").agg(F.collect_set(F.struct("item_at", slots.alias("slots"))).alias("windows"))
    aligned = aligned.withColumn("slots", F.array_distinct(F.flatten("windows.slots"))).withColumn("mixed", F.filter("slots", _is_mixed))
    aligned = aligned.withColumn("places", F.filter("windows", lambda x: ~F.arrays_overlap(x["slots"], "mixed"))["item_at"])
    exact = F.forall("slots", lambda x: x["item_values"] == x["values"])
    whole = aligned.where(F.size("places") > 0).groupBy(*owner).agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_windows"), F.bool_and(exact).alias("exact"))
    sized = whole.join(sizes.withColumnsRenamed({"item_id": "sized_id", "item_key": "sized_key"}), F.col("item_id").eqNullSafe(F.col("sized_id")) & (F.col("item_key") == F.col("sized_key")))
    enough = F.least(F.lit(float(ENOUGH_WINDOWS)), ENOUGH_SHARE * F.col("n_item_windows"))
    leaked = sized.where(F.col("n_windows") >= enough).select("doc_id", "text_key", "item_id", "n_windows", "n_item_windows", "exact")
    short = _whole_items(texts, whole_items, sizes)
    return leaked if short is None else leaked.unionByName(short)


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    leaks = leaked_items(docs, items).select(F.col("doc_id").alias("leak_id"), F.col("text_key").alias("leak_key")).distinct()
    same = docs["doc_id"].eqNullSafe(leaks["leak_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == leaks["leak_key"])
    return docs.join(leaks, same, "left_anti")


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return leaked_items(read("documents"), read("benchmark")).drop("text_key")
