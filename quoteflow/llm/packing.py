"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths, at most one row for each length, reaches the driver.
There the configuration linear program is solved approximately: its columns are ways to
fill a sequence, its prices follow multiplicative weights that fall for lengths covered
beyond their share, and a knapsack table over all capacities prices the best filling around
every length at once. The fractional copies of the columns are then rounded; what is left
goes where it fits best, in groups of equal sequences. Documents of a length are numbered in
parallel and find their place by number.
"""

from __future__ import annotations

import math
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm import symbols
from quoteflow.llm.storage import checkpointed

SEQUENCE = 4096
END_ID = 1
ROUNDS = 4
LEAST_WORTH = 1 - 1 / 256
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(tokenizer: str, sequence: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from quoteflow.llm.tokens import WordTokens

        encoder, end = WordTokens(tokenizer), np.array([END_ID], "<u4").tobytes()
        for batch, part in symbols.slices(batches, "text"):
            out = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(part)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence)):
                    cut = ids[at : at + 4 * sequence]
                    out.append((doc_id, piece, at // 4, len(cut) // 4, zlib.crc32(cut)))
            columns = zip(*out)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32() if i == 1 else pa.int64()) for i, x in enumerate(columns)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return rows


def _best_fillings(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each capacity the highest price of lengths that fit (each any number of times),
    and the length to take first (0: none). prices[length - 1] is 0 for absent lengths."""
    best, take = np.zeros(len(prices) + 1), np.zeros(len(prices) + 1, np.int64)
    lengths = np.flatnonzero(prices) + 1
    price = prices[lengths - 1]
    for room in range(1, len(best)):
        fit = np.searchsorted(lengths, room, "right")
        if fit:
            total = price[:fit] + best[room - lengths[:fit]]
            first = int(total.argmax())
            best[room], take[room] = total[first], lengths[first]
    return best, take


def _fractional(left: np.ndarray, rounds: int) -> dict[tuple[int, ...], tuple[float, float]]:
    """Columns that together cover all pieces, with what each is worth by the last prices
    that it was taken at (1: no column is worth more) and its fractional number of copies.

    Each round asks for the next equal share of every length. Lengths that are behind get a
    column around them; the prices of lengths that others have covered beyond it fall."""
    sequence = len(left) - 1
    sizes, lengths = np.arange(len(left)), np.flatnonzero(left)[::-1].tolist()
    need, covered = np.maximum(left, 1), np.zeros(len(left))
    weights = 1 + sizes / (8 * sequence)
    columns: dict[tuple[int, ...], tuple[float, float]] = {}
    for turn in range(1, rounds + 1):
        prices = np.where(left > 0, sizes * weights, 0)
        best, take = _best_fillings(prices[1:])
        for length in lengths:
            behind = left[length] * turn / rounds - covered[length]
            if behind <= 1e-9:
                continue
            column, room = [length], sequence - length
            while take[room]:
                column.append(int(take[room]))
                room -= column[-1]
            uses = Counter(column)
            copies = behind / uses[length]
            for x, n in uses.items():
                covered[x] += n * copies
            key = tuple(sorted(column, reverse=True))
            columns[key] = (prices[length] + best[sequence - length]) / best[sequence], columns.get(key, (0, 0.0))[1] + copies
        weights *= np.exp(-0.1 * np.clip(covered / need - turn / rounds, -1, 1))
    return columns


def fill_sequences(counts: dict[int, int], sequence: int = SEQUENCE, rounds: int = ROUNDS) -> list[tuple[int, tuple[int, ...]]]:
    """Ways to fill sequences as (copies, lengths), which together hold `counts[length]`
    pieces of each length. The work depends on the lengths there are, not on the counts.

    The fractional solution is rounded down first. What is left is solved again and rounded
    up, as far as there are pieces. Best fit places the rest, or all if that takes fewer."""
    left = np.zeros(sequence + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plain, filled = _best_fit(left, sequence), []
    for rounded in (math.floor, math.ceil):
        columns = _fractional(left, rounds) if left.any() else {}
        for column, (worth, copies) in sorted(columns.items(), key=lambda x: (-round(x[1][0], 3), -x[1][1])):
            uses = Counter(column)
            whole = min(rounded(copies), *(int(left[x]) // n for x, n in uses.items()))
            if whole and worth > LEAST_WORTH:
                filled.append((whole, column))
                for x, n in uses.items():
                    left[x] -= n * whole
    return min(filled + _best_fit(left, sequence), plain, key=lambda ways: sum(copies for copies, _ in ways))


def _best_fit(left: np.ndarray, sequence: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best-fit decreasing, over groups of sequences filled alike."""
    groups: list[tuple[int, int, tuple[int, ...]]] = []
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            at = bisect_left(groups, (length,))
            if at == len(groups):
                each = min(sequence // length, count)
                copies = count // each
                insort(groups, (sequence - each * length, copies, (length,) * each))
                count -= copies * each
                continue
            room, copies, column = groups.pop(at)
            used = min(copies, count)
            if copies > used:
                insort(groups, (room, copies - used, column))
            insort(groups, (room - length, used, (*column, length)))
            count -= used
    return [(copies, column) for _, copies, column in groups]


def _places(filled: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Sorted rows of length, first number, first sequence, offset: the pieces of a length
    from that number on go to consecutive sequences, at that offset."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for copies, column in filled:
        offset = 0
        for length in column:
            rows.append((length, used[length], sequence, offset))
            used[length] += copies
            offset += length
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _placed(places) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            found = table[np.searchsorted(keys, (length << 48) + number, "right") - 1]
            columns = [batch.column(x) for x in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found[:, 2] + number - found[:, 1]), pa.array(found[:, 3])], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return rows


def packed(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", sequence: int = SEQUENCE) -> DataFrame:
    """A row for each piece of a document with its place in a sequence.

    A document is its token ids and an end id; only one longer than a sequence is cut.
    Null and blank texts are the end id alone. Repeated rows and rows without an id are
    packed like any others. Other columns are ignored."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = checkpointed(texts.mapInArrow(_pieces(tokenizer, sequence), _PIECES).withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))))
    parts = pieces.groupBy("length", "part").count()
    lengths = {row["length"]: row["n"] for row in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = parts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    numbered = pieces.withColumn("within", within - 1).join(first, ["length", "part"]).withColumn("number", F.col("first") + F.col("within"))
    places = spark.sparkContext.broadcast(_places(fill_sequences(lengths, sequence)))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(_placed(places), f"{_PIECES}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 4096-token sequences, by the tokenizer in TOKENIZER_DIR."""
    return packed(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
