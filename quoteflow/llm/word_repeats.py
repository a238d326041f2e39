"""Remove word passages that already stand earlier in the corpus.

Suffixes are split by their first words into groups that fit in memory: grams
first, then as many more words as a large group needs. Each group's sorted
suffixes and their common-prefix lengths are its suffix tree; internal nodes at
least a window deep are the repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quoteflow.llm import repeats, symbols

WINDOW = 20
GRAM = 5
GROUP_SUFFIXES = 1 << 18
_RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _word_symbols(texts: symbols.Texts) -> tuple[np.ndarray, np.ndarray]:
    found = symbols.words(texts)
    return found.code | np.uint64(1), symbols.ends_of(found.row, len(texts.bounds) - 1)


def prefix_groups(suffixes: np.ndarray, members: np.ndarray, depth: int = 0) -> Iterator[np.ndarray]:
    """Split suffixes by their first words until each group fits or all words are used."""
    if len(members) <= GROUP_SUFFIXES or depth == suffixes.shape[1]:
        yield members
        return
    words = suffixes[members, depth]
    order = np.argsort(words, kind="stable")
    cuts = np.flatnonzero(np.diff(words[order])) + 1
    small: list[np.ndarray] = []
    for group in np.split(members[order], cuts):
        if len(group) > GROUP_SUFFIXES:
            yield from prefix_groups(suffixes, group, depth + 1)
        else:
            small.append(group)
            if sum(map(len, small)) > GROUP_SUFFIXES:
                yield np.concatenate(small)
                small = []
    if small:
        yield np.concatenate(small)


def deep_nodes(suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and for each in that order the number of its node `depth` words deep."""
    order = np.argsort(np.ascontiguousarray(suffixes[:, :depth].astype(">u8")).view(f"S{8 * depth}").ravel(), kind="stable")
    ordered = suffixes[order, :depth]
    common = np.minimum.accumulate(ordered[1:] == ordered[:-1], axis=1).sum(axis=1)
    return order, np.concatenate([[0], np.cumsum(common < depth)])


def _compare(wide: np.ndarray, valid: np.ndarray, when: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low, high = np.full(len(wide), WINDOW), np.full(len(wide), -1)
    row, offset = np.nonzero(valid)
    suffixes = np.lib.stride_tricks.sliding_window_view(wide, WINDOW, axis=1)[row, offset]
    for members in prefix_groups(suffixes, np.arange(len(row))):
        order, node = deep_nodes(suffixes[members], WINDOW)
        at = members[order]
        first = np.full(int(node[-1]) + 1 if len(node) else 0, np.iinfo(np.int64).max)
        own = when[row[at], offset[at]]
        np.minimum.at(first, node, own)
        again = at[first[node] < own]
        np.minimum.at(low, row[again], offset[again])
        np.maximum.at(high, row[again], offset[again])
    return low, high


RULE = repeats.Rule(WINDOW, GRAM, _word_symbols, _compare, within_text=True)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "text", "spans"))):
            words = text.encode().split()
            kept, at = [], 0
            for start, stop in repeats.joined_spans(spans):
                kept += words[at:start]
                at = stop
            kept += words[at:]
            out.append((doc_id, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        columns = list(zip(*out)) or [()] * 4
        yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in columns[:3]), pa.array(columns[3], pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def repeated_word_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with `spans`, the ranges of words covered by 20-word windows that
    also start earlier: in a document with a smaller id, or further up in the same one.
    Null texts have no words; documents without an id count as the last; of rows that
    share an id, the same position is taken in any one order; null spans mean none.
    Other columns are ignored."""
    texts = repeats.with_keys(docs, id_col, text_col)
    return repeats.texts_with_spans(texts, repeats.repeated_spans(texts, RULE, np.uint64))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many a repeat removes, and the SHA-256 of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return repeated_word_spans(docs).select("doc_id", "text", "spans").mapInArrow(_kept, _RESULT)
