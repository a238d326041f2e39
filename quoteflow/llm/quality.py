"""Reject documents that mostly repeat themselves.

A suffix array over the words of each document, built by prefix doubling for many
documents at once, brings equal beginnings together. The longest prefix that a suffix
shares with a neighbour is its longest repeat; the spans of these repeats together cover
the maximal repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.llm import symbols

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
_MARKS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]


class Limits(NamedTuple):
    """Most that repeats of `least` words or more may cover of a document, in percent, and
    most words that its longest repeat may have (a repeat may overlap its copy)."""

    least: int = 4
    covered_percent: int = 50
    longest: int = 200


def longest_repeats(row: np.ndarray, code: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest word sequence that starts there and again
    elsewhere in its row. Rows are numbered upwards."""
    size = len(code)
    if not size:
        return np.zeros(0, np.int64)
    order = np.lexsort((code, row))
    new = np.ones(size, bool)
    new[1:] = (code[order][1:] != code[order][:-1]) | (row[order][1:] != row[order][:-1])
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0))
    end = np.searchsorted(row, row, "right")
    ranks, step = [rank], 1
    while True:
        counts = np.bincount(rank, minlength=size)
        open_ = np.flatnonzero(counts[rank] > 1)
        if not len(open_):
            break
        ahead = open_ + step
        later = np.where(ahead < end[open_], rank[np.minimum(ahead, size - 1)], -1)
        by = np.lexsort((later, rank[open_]))
        own, later = rank[open_][by], later[by]
        place = np.arange(len(by))
        starts = np.append(True, own[1:] != own[:-1])
        splits = starts | np.append(True, later[1:] != later[:-1])
        rank = rank.copy()
        rank[open_[by]] = own + np.maximum.accumulate(np.where(splits, place, 0)) - np.maximum.accumulate(np.where(starts, place, 0))
        ranks.append(rank)
        step *= 2
    suffixes = np.argsort(rank)
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    common, owner = np.zeros(size - 1, np.int64), row[suffixes]
    active = np.flatnonzero(owner[1:] == owner[:-1])
    for level in range(len(ranks) - 1, -1, -1):
        inside = active[(a[active] < end[suffixes[:-1][active]]) & (b[active] < end[suffixes[1:][active]])]
        equal = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        common[equal] += 1 << level
        a[equal] += 1 << level
        b[equal] += 1 << level
    longest = np.zeros(size, np.int64)
    np.maximum.at(longest, suffixes[:-1], common)
    np.maximum.at(longest, suffixes[1:], common)
    return longest


def _covered(bounds: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Words of each row under spans that stay inside their rows."""
    depth = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, start + length, -1)
    return np.diff(np.append(0, np.cumsum(np.cumsum(depth)[:-1] > 0))[bounds])


def _again(row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes occur twice or more in their row, and which of those aren't the first."""
    order = np.lexsort((code, row))
    same = (row[order][1:] == row[order][:-1]) & (code[order][1:] == code[order][:-1])
    twice, later = np.zeros(len(row), bool), np.zeros(len(row), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def measures(rows: symbols.Texts, least: int) -> list[np.ndarray]:
    """The counts of each row, in the order of the result's columns."""
    n = len(rows.bounds) - 1
    words = symbols.words(rows)
    bounds = symbols.ends_of(words.row, n)
    per_row = lambda flags: np.diff(np.append(0, np.cumsum(flags))[rows.bounds])
    chars = np.append(0, np.cumsum((rows.data & 0xC0) != 0x80))
    word_chars = np.append(0, np.cumsum(chars[words.end] - chars[words.start]))
    breaks = np.flatnonzero(rows.data == 10)
    start = np.unique(np.concatenate([rows.bounds[:-1], breaks + 1]))
    start = start[start < len(rows.data)]
    stop = np.minimum(np.append(breaks, len(rows.data))[np.searchsorted(breaks, start)], rows.bounds[np.searchsorted(rows.bounds, start, "right")])
    filled = np.searchsorted(words.start, start) < np.searchsorted(words.start, stop)
    start, stop = start[filled], stop[filled]
    line_row = np.searchsorted(rows.bounds, start, "right") - 1
    lines = symbols.run_codes(symbols.prefix_sums(symbols.byte_codes(rows.data)), start, stop)
    dup_lines = np.bincount(line_row[_again(line_row, lines)[1]], minlength=n)
    windows = symbols.gram_codes(symbols.prefix_sums(words.code), WINDOW)
    at = np.flatnonzero(words.row[: len(windows)] == words.row[WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    at = at[_again(words.row[at], windows[at])[0]]
    longest = longest_repeats(words.row, words.code)
    deep = np.flatnonzero(longest >= least)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, words.row, longest)
    return [np.diff(bounds), np.diff(word_chars[bounds]), per_row(_MARKS[rows.data]), dup_lines, _covered(bounds, at, np.full(len(at), WINDOW)), _covered(bounds, deep, longest[deep]), most]


def with_quality(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text", whole_row: bool = False) -> DataFrame:
    """Per document its text key, counts, base_failed and kept; with `whole_row` also `row`, all its columns.

    base_failed: under 20 words, or over 30 % of the words in 8-word windows that occur
    twice. kept: not so, and within `limits`. Null and blank texts have no words and fail.
    Each row, repeated or without an id, is judged by its own text. Other columns are
    ignored."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in symbols.slices(batches, "text"):
            counts = [pa.array(x.astype(np.int64)) for x in measures(part, limits.least)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), *counts], [*own, *_COUNTS])

    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"), *([F.struct("*").alias("row")] if whole_row else []))
    own = [c for c in texts.columns if c != "text"]
    counted = texts.mapInArrow(rows, T.StructType([*(texts.schema[c] for c in own), *(T.StructField(c, T.LongType()) for c in _COUNTS)]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    within = (100 * F.col("n_covered_words") <= limits.covered_percent * F.col("n_words")) & (F.col("longest_repeat") <= limits.longest)
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & within)


def of_good_quality(docs: DataFrame) -> DataFrame:
    """The documents that `with_quality` keeps, with all their columns."""
    return with_quality(docs, whole_row=True).where("kept").select("row.*")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its counts of words, symbols and repeats, and whether it is kept."""
    columns = ["doc_id", *_COUNTS[:5], "base_failed", "kept", *_COUNTS[5:]]
    return with_quality(spark.read.parquet(f"{folder}/documents.parquet")).select(columns)
