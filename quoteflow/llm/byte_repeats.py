"""Remove byte strings that already stand in an earlier document.

Windows are ordered as in a suffix array built by bucket-pointer refinement:
suffixes start in buckets of equal 8-byte beginnings, and each pass splits the
buckets by the bucket numbers found at a later offset, using the numbers that
the last pass has refined. Three passes tell 50-byte beginnings apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quoteflow.llm import repeats, symbols

WINDOW = 50
GRAM = 12
_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def refined_buckets(wide: np.ndarray, window: int) -> np.ndarray:
    """Bucket numbers of all `window`-byte strings in each row: equal numbers, equal strings."""
    length = 1
    while length * 2 <= min(8, window):
        length *= 2
    columns = wide.shape[1] - length + 1
    value = np.zeros((len(wide), columns), np.uint64)
    for i in range(length):
        value = (value << np.uint64(8)) | wide[:, i : i + columns]
    buckets = np.unique(value, return_inverse=True)[1].reshape(value.shape)
    while length < window:
        step = min(length, window - length)
        pair = (buckets[:, : buckets.shape[1] - step].astype(np.uint64) << np.uint64(32)) | buckets[:, step:].astype(np.uint64)
        buckets = np.unique(pair, return_inverse=True)[1].reshape(pair.shape)
        length += step
    return buckets


def _compare(wide: np.ndarray, valid: np.ndarray, when: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row, offset = np.nonzero(valid)
    bucket = refined_buckets(wide, WINDOW)[row, offset]
    first = np.full(int(bucket.max()) + 1 if len(bucket) else 0, np.iinfo(np.int64).max)
    np.minimum.at(first, bucket, when[row, offset])
    again = first[bucket] < when[row, offset]
    low, high = np.full(len(wide), WINDOW), np.full(len(wide), -1)
    np.minimum.at(low, row[again], offset[again])
    np.maximum.at(high, row[again], offset[again])
    return low, high


RULE = repeats.Rule(WINDOW, GRAM, lambda texts: (texts.data, texts.bounds), _compare)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "text", "spans"))):
            data, spans = text.encode(), repeats.joined_spans(spans)
            digest, at = hashlib.sha256(), 0
            for start, stop in spans:
                digest.update(data[at:start])
                at = stop
            digest.update(data[at:])
            out.append((doc_id, len(data), sum(b - a for a, b in spans), len(spans), digest.hexdigest()))
        columns = list(zip(*out)) or [()] * 5
        yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in columns[:4]), pa.array(columns[4], pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_byte_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with `spans`, the byte ranges covered by 50-byte strings that also
    start in a document with a smaller id. Null texts are empty; documents without an id
    count as the last; rows that share an id don't count against each other; null spans
    mean none. Other columns are ignored."""
    texts = repeats.with_keys(docs, id_col, text_col)
    return repeats.texts_with_spans(texts, repeats.repeated_spans(texts, RULE, np.uint8))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many a repeat removes, in how many runs, and the
    SHA-256 of what stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return repeated_byte_spans(docs).select("doc_id", "text", "spans").mapInArrow(_kept, _RESULT)
