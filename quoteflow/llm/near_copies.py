"""Group documents whose SimHash fingerprints differ in few bits.

Fingerprints are cut into six blocks. Two that differ in at most four bits agree in two
blocks at least, so each fingerprint is filed under every pair of its blocks. Inside a
file, pivot tables hold the Hamming distances to fixed reference fingerprints: by the
triangle inequality, no coordinate of a linked pair differs by more than the limit. The
pairs left are verified. A file with many fingerprints is split over tasks, and each
task returns a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import symbols
from quoteflow.llm.components import connected_components, merge_labels
from quoteflow.llm.storage import checkpointed

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
FILE_SIZE = 2048
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
PIVOTS = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 64, 16, np.uint64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: a bit is 1 if it is set in over half of its shingles'
    hashes. Letters A to Z are lowered; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1 :]
    first = np.concatenate([[0], ends[: len(last) - 1] + 1])
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        chunk = hashes[part : part + (1 << 16)]
        counts += np.unpackbits(chunk.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle_words: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in symbols.slices(batches, "text"):
            data, bounds = part.data.tobytes(), part.bounds.tolist()
            codes = np.array([fingerprint(data[a:b], shingle_words) for a, b in zip(bounds, bounds[1:])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(codes.view(np.int64))], ["doc_id", "text_key", "code"])

    return rows


def linked(file: np.ndarray, half: np.ndarray, codes: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links inside each file, as two arrays of positions.

    Rows are sorted by file. Where `half` tells two halves of a split file apart (1, 2;
    0: whole), only links between them are looked for."""
    table = np.bitwise_count(codes[:, None] ^ PIVOTS)
    order = np.lexsort((table[:, 0], file))
    file, half, codes, table = file[order], half[order], codes[order], table[order].astype(np.int8)
    label, left, step = np.arange(len(codes)), np.arange(len(codes)), 0
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    while len(left):
        step += 1
        left = left[left + step < len(codes)]
        left = left[(file[left] == file[left + step]) & (table[left + step, 0] - table[left, 0] <= max_bits)]
        a = left[(half[left] == 0) | (half[left] != half[left + step])]
        for pivot in range(1, len(PIVOTS)):
            a = a[np.abs(table[a, pivot] - table[a + step, pivot]) <= max_bits]
        a = a[np.bitwise_count(codes[a] ^ codes[a + step]) <= max_bits]
        waiting.append((a, a + step))
        if len(waiting) > 64 or not len(left):
            label = merge_labels(label, *(np.concatenate(x) for x in zip(*waiting)))
            waiting = []
    joined = np.flatnonzero(label != np.arange(len(label)))
    return order[joined], order[label[joined]]


def _links(max_bits: int) -> Callable:
    def found(table: pa.Table) -> pa.RecordBatch:
        keys = [table[x].to_numpy() for x in ("key", "one", "two")]
        new = np.any([np.diff(x, prepend=x[:1]) != 0 for x in keys], axis=0)
        codes = table["code"].to_numpy().view(np.uint64)
        a, b = linked(np.cumsum(new), table["half"].to_numpy(), codes, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(codes[a].view(np.int64)), pa.array(codes[b].view(np.int64))], ["a", "b"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column(0).to_numpy()
            begins = int(np.searchsorted(key, key[-1]))
            if begins or waiting and waiting[-1].column(0)[-1].as_py() != key[0]:
                yield found(pa.Table.from_batches([*waiting, batch.slice(0, begins)]))
                waiting = []
            waiting.append(batch.slice(begins))
        if waiting:
            yield found(pa.Table.from_batches(waiting))

    return rows


def _files(codes: DataFrame) -> DataFrame:
    """Each fingerprint under every pair of its blocks: key, code, and for a file that is
    split the two parts to compare (one, two) and which of them the row belongs to."""
    block = lambda start, size: F.shiftrightunsigned("code", start).bitwiseAND(F.lit((1 << size) - 1))
    keys = [F.shiftleft(F.shiftleft(block(*a), 11).bitwiseOR(block(*b)), 5).bitwiseOR(F.lit(i)) for i, (a, b) in enumerate(combinations(BLOCKS, 2))]
    filed = codes.select("code", F.explode(F.array(*keys)).alias("key"))
    large = filed.groupBy("key").count().where(F.col("count") > FILE_SIZE).select("key", F.ceil(F.col("count") / (FILE_SIZE // 2)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    split = filed.join(large, "key", "left").withColumn("part", F.coalesce(part, F.lit(0)))
    with_others = F.transform(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1), lambda other: F.struct(F.least("part", other).alias("one"), F.greatest("part", other).alias("two"), F.when(other == F.col("part"), 0).when(other > F.col("part"), 1).otherwise(2).alias("half")))
    return split.select("code", "key", F.inline(with_others))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document doc_id, text_key (a hash that tells rows with one id apart), code (the
    fingerprint as a signed number) and component_id: the smallest id reachable over
    fingerprints that differ in at most `max_bits` bits.

    Null and blank texts have fingerprint 0 and are linked like any others. Rows without
    an id are linked but name no component; a component of such rows alone has a null id.
    Repeated rows come back as often as they came. Other columns are ignored."""
    if max_bits > 4:
        raise ValueError("six blocks leave two equal ones for up to four differing bits only")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    prints = checkpointed(rows.mapInArrow(_fingerprints(shingle_words), "doc_id long, text_key long, code long"))
    codes = checkpointed(prints.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    files = _files(codes.select("code")).repartition("key", "one", "two").sortWithinPartitions("key", "one", "two")
    roots = connected_components(files.select("key", "one", "two", "half", "code").mapInArrow(_links(max_bits), "a long, b long")).withColumnRenamed("node", "code")
    rooted = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("code", "component_id")
    return prints.join(named, "code").select("doc_id", "text_key", "code", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest id. A row
    that repeats another's id and text goes too. Groups whose rows all lack an id keep one
    row for each text."""
    kept = near_copy_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    same = keyed["id"].eqNullSafe(kept["kept_id"]) & (keyed["text_key"] == kept["kept_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["id", "text_key"]).select("row.*")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its 64-bit fingerprint and the smallest document id of its group."""
    groups = near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
