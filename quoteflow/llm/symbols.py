"""Vectorised views of text columns: bytes, words and hashes of their runs.

Arrow batches reach a task as one byte buffer per column. The functions here
work on whole buffers with numpy, so no step loops over words in Python.
Words are the maximal runs of characters other than the six ASCII blanks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, 256, np.uint64)
_IS_BLANK = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(BLANKS, np.uint8))


class Texts(NamedTuple):
    """Consecutive rows of a text column as bytes; row i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of consecutive rows: row number, first and end byte, and a hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray


def texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The UTF-8 bytes of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(whole[bounds[0] : bounds[-1]], bounds - bounds[0])


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of whole rows of about `size` text bytes, so that the
    arrays a step makes stay small. A text longer than that is a run of its own."""
    for batch in batches:
        all_rows = texts(batch.column(batch.schema.get_field_index(column)))
        first = 0
        while first < batch.num_rows:
            end = int(np.searchsorted(all_rows.bounds, all_rows.bounds[first] + size, "right")) - 1
            end = min(max(end, first + 1), batch.num_rows)
            low, high = all_rows.bounds[first], all_rows.bounds[end]
            yield batch.slice(first, end - first), Texts(all_rows.data[low:high], all_rows.bounds[first : end + 1] - low)
            first = end


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, at least `size` of them."""
    return _powers(1 << max(12, int(size).bit_length()))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    codes = codes ^ (codes >> np.uint64(32))
    codes *= np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    return codes


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running sums from which `run_codes` takes the hash of any run."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0][: len(codes)], out=sums[1:])
    return sums


def run_codes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs [start, end): equal runs have equal hashes wherever they start."""
    return mixed((sums[end] - sums[start]) * powers(len(sums))[1][start])


def gram_codes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` symbols, by start."""
    count = max(0, len(sums) - size)
    return mixed((sums[size:] - sums[:count]) * powers(len(sums))[1][:count]) if count else np.zeros(0, np.uint64)


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _CODES[data]


def words(rows: Texts) -> Words:
    """All words of the rows, in order."""
    blank = np.ones(len(rows.data) + 1, bool)
    blank[:-1] = _IS_BLANK[rows.data]
    cut = np.zeros(len(rows.data) + 1, bool)
    cut[rows.bounds] = True
    before = np.ones(len(blank), bool)
    before[1:] = blank[:-1]
    start = np.flatnonzero(~blank & (before | cut))
    end = np.flatnonzero(~before & (blank | cut))
    row = np.searchsorted(rows.bounds, start, "right") - 1
    return Words(row, start, end, run_codes(prefix_sums(byte_codes(rows.data)), start, end))


def ends_of(row: np.ndarray, rows: int) -> np.ndarray:
    """Bounds of each row's symbols: row i has symbols [bounds[i], bounds[i + 1])."""
    return np.searchsorted(row, np.arange(rows + 1))
