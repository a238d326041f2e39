"""Score documents by masked pseudo-likelihood.

A small network predicts each word from the two words on either side. A document's score is
the sum of the log-probabilities of its words, each given the others around it.

The vocabulary comes from the counts of all words of all documents and grows with the number
of distinct ones. The network tells the most frequent words apart: it predicts a word's group
and then the word among its group. For the rest it predicts a class by hash, and the chance of
the word within its class comes from the counts. In each round, each task trains on every word of its own
texts, a run of texts at a time, and the mean of all tasks' weights, weighted by their words,
starts the next round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import symbols
from quoteflow.llm.storage import checkpointed

CLASS_BITS, HIDDEN, SIDE = 5, 24, 2
CLASSES = 1 << CLASS_BITS
LEAST_GROUPS = 16
ROUNDS = 3
RATE = 0.05
LEAST_BATCH, MOST_BATCH = 256, 8192
BLOCK = 4096
_AROUND = [*range(-SIDE, 0), *range(1, SIDE + 1)]
_TINY = np.float32(1e-37)
_LOWER = np.array([*range(65), *range(97, 123), *range(91, 256)], np.uint8)


class Vocabulary(NamedTuple):
    """The sorted hashes of the frequent words and the rank of each, the number of groups
    (each has as many words), and for each class the logarithm of how often its words occur."""

    codes: np.ndarray
    ranks: np.ndarray
    groups: int
    totals: np.ndarray

    @property
    def frequent(self) -> int:
        return self.groups**2


def _words(part: symbols.Texts) -> symbols.Words:
    return symbols.words(part._replace(data=_LOWER[part.data]))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, part in symbols.slices(batches, "text"):
        codes, counts = np.unique(_words(part).code, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], ["code", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in all documents: code, n."""
    return checkpointed(texts.select("text").mapInArrow(_counts, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """About the square root of the number of distinct words are told apart, those that occur most."""
    groups = max(LEAST_GROUPS, int(np.ceil(counts.count() ** 0.25)))
    top = counts.orderBy(F.desc("n"), "code").limit(groups**2).toArrow()
    codes = top["code"].to_numpy().view(np.uint64)
    totals = np.zeros(CLASSES, np.int64)
    classes = counts.groupBy(F.shiftrightunsigned("code", 64 - CLASS_BITS).alias("class")).agg(F.sum("n").alias("n")).toArrow()
    totals[classes["class"].to_numpy()] = classes["n"].to_numpy()
    np.subtract.at(totals, _classes(codes), top["n"].to_numpy())
    order = np.argsort(codes)
    return Vocabulary(codes[order], order, groups, np.log(np.maximum(totals, 1)))


def _classes(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def with_context(words: symbols.Words, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers, and those around each word. Numbers from `known.frequent` on are classes;
    the number after them stands beyond the document's ends."""
    outside = known.frequent + CLASSES
    ids = known.frequent + _classes(words.code)
    if len(known.codes):
        at = np.minimum(np.searchsorted(known.codes, words.code), len(known.codes) - 1)
        ids = np.where(known.codes[at] == words.code, known.ranks[at], ids)
    ids = ids.astype(np.min_scalar_type(outside))
    around = np.full((len(ids), len(_AROUND)), outside, ids.dtype)
    for column, step in enumerate(_AROUND):
        low, high = max(0, -step), len(ids) - max(0, step)
        if low < high:
            same = words.row[low:high] == words.row[low + step : high + step]
            around[low:high, column] = np.where(same, ids[low + step : high + step], around[low:high, column])
    return ids, around


def _shapes(groups: int) -> tuple[tuple[int, ...], ...]:
    top = groups + CLASSES
    return (len(_AROUND), groups**2 + CLASSES + 1, HIDDEN), (HIDDEN,), (HIDDEN, top), (top,), (groups, HIDDEN, groups), (groups, groups)


def _split(flat: np.ndarray, groups: int) -> list[np.ndarray]:
    shapes = _shapes(groups)
    cuts = np.cumsum([int(np.prod(shape)) for shape in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(flat, cuts[:-1]), shapes)]


def first_weights(groups: int) -> np.ndarray:
    draw = np.random.Generator(np.random.PCG64(5))
    return np.concatenate([draw.normal(0, 0.1, int(np.prod(shape))) if len(shape) > 1 else np.zeros(shape) for shape in _shapes(groups)]).astype(np.float32)


def _hidden(weights: list[np.ndarray], around: np.ndarray) -> np.ndarray:
    return np.tanh(sum(weights[0][i].take(around[:, i], axis=0) for i in range(len(_AROUND))) + weights[1])


def _chances(hidden: np.ndarray, outer: np.ndarray, base: np.ndarray) -> np.ndarray:
    """A column of probabilities for each row of `hidden`; numpy sums down columns fastest."""
    scores = outer.T @ hidden.T
    scores += base[:, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def _tops(ids: np.ndarray, groups: int) -> np.ndarray:
    """The group of each frequent word; the classes come after the groups."""
    ids = ids.astype(np.int64)
    return np.where(ids < groups**2, ids // groups, ids - groups**2 + groups)


def _by_group(ids: np.ndarray, groups: int) -> Iterator[tuple[int, slice, np.ndarray]]:
    """Each group that sorted word numbers fall into, where they stand, and their places in it."""
    cuts = np.searchsorted(ids, np.arange(groups + 1) * groups)
    for group in np.flatnonzero(np.diff(cuts)).tolist():
        part = slice(int(cuts[group]), int(cuts[group + 1]))
        yield group, part, ids[part].astype(np.int64) - group * groups


def log_chances(flat: np.ndarray, groups: int, ids: np.ndarray, around: np.ndarray, block: int = 1 << 14) -> np.ndarray:
    """Log-probability of each frequent word, or of the class of another, given the words around it."""
    weights, out = _split(flat, groups), np.zeros(len(ids))
    for at in range(0, len(ids), block):
        order = at + np.argsort(ids[at : at + block], kind="stable")
        own, hidden = ids[order], _hidden(weights, around[order])
        chance = np.log(_chances(hidden, weights[2], weights[3])[_tops(own, groups), np.arange(len(own))] + _TINY)
        for group, part, place in _by_group(own, groups):
            chance[part] += np.log(_chances(hidden[part], weights[4][group], weights[5][group])[place, np.arange(len(place))] + _TINY)
        out[order] = chance
    return out


def _sums_by(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sum of the rows of each."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[first], np.add.reduceat(rows.take(order, axis=0), first, axis=0)


class Training:
    """AdaGrad over any number of runs of words. Batches grow with the words seen: small ones
    learn fast at first, and large ones cost less once the weights have settled."""

    def __init__(self, flat: np.ndarray, groups: int) -> None:
        self.flat, self.seen, self._groups = flat.copy(), 0, groups
        self._weights, self._squares = _split(self.flat, groups), _split(np.full(len(flat), 1e-3, np.float32), groups)

    def learn(self, ids: np.ndarray, around: np.ndarray) -> None:
        """One pass over the words in mixed order."""
        order = np.random.Generator(np.random.PCG64(len(ids))).permutation(len(ids))
        ids, around, at = ids[order], around[order], 0
        while at < len(ids):
            end = at + min(max(self.seen // 16, LEAST_BATCH), MOST_BATCH)
            self._step(ids[at:end], around[at:end])
            self.seen += len(ids[at:end])
            at = end

    def _step(self, own: np.ndarray, near: np.ndarray) -> None:
        order = np.argsort(own, kind="stable")
        own, near = own[order], near[order]
        hidden = _hidden(self._weights, near)
        error = _chances(hidden, self._weights[2], self._weights[3])
        error[_tops(own, self._groups), np.arange(len(own))] -= 1
        error /= len(own)
        back = error.T @ self._weights[2].T
        for group, part, place in _by_group(own, self._groups):
            inside = _chances(hidden[part], self._weights[4][group], self._weights[5][group])
            inside[place, np.arange(len(place))] -= 1
            inside /= len(own)
            back[part] += inside.T @ self._weights[4][group].T
            self._move(4, group, (inside @ hidden[part]).T)
            self._move(5, group, inside.sum(axis=1))
        back *= 1 - hidden**2
        for i in range(len(_AROUND)):
            keys, slope = _sums_by(near[:, i], back)
            self._move(0, (i, keys), slope)
        for which, slope in enumerate((back.sum(axis=0), (error @ hidden).T, error.sum(axis=1)), 1):
            self._move(which, ..., slope)

    def _move(self, which: int, part: object, slope: np.ndarray) -> None:
        square = self._squares[which][part] + slope**2
        self._squares[which][part] = square
        self._weights[which][part] -= RATE * slope / np.sqrt(square)


def _round(known: Vocabulary, weights) -> Callable:
    """Blocks of the task's weights, each times the number of words trained on."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training = Training(weights.value, known.groups)
        for _, part in symbols.slices(batches, "text"):
            training.learn(*with_context(_words(part), known))
        if training.seen:
            blocks = [training.flat[at : at + BLOCK].tobytes() for at in range(0, len(training.flat), BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks))), pa.array([training.seen] * len(blocks)), pa.array(blocks, pa.binary())], ["block", "seen", "weights"])

    return rows


def _means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weighted mean of each block, of which all rows are in this task."""
    sums: dict[int, np.ndarray] = {}
    words: dict[int, int] = {}
    for batch in batches:
        for block, seen, weights in zip(*(column.to_pylist() for column in batch.columns)):
            sums[block] = sums.get(block, 0) + np.frombuffer(weights, np.float32).astype(np.float64) * seen
            words[block] = words.get(block, 0) + seen
    means = [(sums[block] / words[block]).astype(np.float32).tobytes() for block in sums]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(means, pa.binary())], ["block", "weights"])


def trained_model(texts: DataFrame, known: Vocabulary) -> np.ndarray:
    """Weights trained on every word of all documents, averaged over tasks after each round."""
    flat = first_weights(known.groups)
    for _ in range(ROUNDS):
        weights = texts.sparkSession.sparkContext.broadcast(flat)
        blocks = texts.select("text").mapInArrow(_round(known, weights), "block long, seen long, weights binary")
        means = blocks.repartition("block").mapInArrow(_means, "block long, weights binary").toArrow().sort_by("block")
        if means.num_rows:
            flat = np.frombuffer(b"".join(means["weights"].to_pylist()), np.float32)
    return flat


def _scores(known: Vocabulary, weights) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in symbols.slices(batches, "text"):
            words = _words(part)
            ids, around = with_context(words, known)
            chances = log_chances(weights.value, known.groups, ids, around)
            rare = ids >= known.frequent
            chances[rare] -= known.totals[_classes(words.code[rare])]
            counts, others = np.bincount(words.row, minlength=batch.num_rows), np.bincount(words.row[rare], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(counts), pa.array(others), pa.array(np.bincount(words.row, chances, batch.num_rows))], ["doc_id", "text_key", "n_words", "n_rare", "chance"])

    return rows


def _rare_words(known: Vocabulary) -> Callable:
    """The words of each text that aren't told apart, and how often they occur in it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in symbols.slices(batches, "text"):
            words = _words(part)
            rare = ~np.isin(words.code, known.codes)
            code, key = words.code[rare].view(np.int64), batch.column("text_key").to_numpy()[words.row[rare]]
            order = np.lexsort((code, key))
            code, key = code[order], key[order]
            new = np.ones(len(code), bool)
            new[1:] = (code[1:] != code[:-1]) | (key[1:] != key[:-1])
            first = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays([pa.array(key[first]), pa.array(code[first]), pa.array(np.diff(first, append=len(code)))], ["text_key", "code", "times"])

    return rows


def scored(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its words, the sum of their log-probabilities and the mean per word.
    Null and blank texts have no words, sum 0 and a null mean. Each row, repeated or without
    an id, is scored by its own text. Other columns are ignored."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    counts = word_counts(texts)
    known = vocabulary(counts)
    weights = docs.sparkSession.sparkContext.broadcast(trained_model(texts, known))
    sums = texts.mapInArrow(_scores(known, weights), "doc_id long, text_key long, n_words long, n_rare long, chance double")
    # Copies of a text add to the same mean, which stays that of one of them.
    rare = texts.select("text", "text_key").mapInArrow(_rare_words(known), "text_key long, code long, times long").join(counts, "code")
    means = rare.groupBy("text_key").agg((F.sum(F.col("times") * F.log("n")) / F.sum("times")).alias("mean_log_count"))
    whole = F.col("chance") + F.col("n_rare") * F.coalesce("mean_log_count", F.lit(0.0))
    return sums.join(means, "text_key", "left").select("doc_id", "n_words", whole.alias("log_likelihood"), F.try_divide(whole, "n_words").alias("mean_log_likelihood"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's words can be told from those around them."""
    return scored(spark.read.parquet(f"{folder}/documents.parquet"))
