"""Find every window of symbols that also starts earlier in a corpus.

Bytes and words are both handled as integer symbols. Of each text, only some
suffixes are looked at: those whose first `gram` symbols have the smallest
hash of some window. The choice depends on the window's content alone, so equal
windows always contain an equal chosen gram at the same place, and windows need
comparing only where a gram recurs.

1. A window holds at least half of the symbols that it has beside its gram on one
   side, so count both half-extended grams. A bitmap marks those that recur. It grows with
   the texts up to a fixed size; with many more texts it lets more through, never fewer.
2. Take each gram of which a side recurs with its context: all symbols of those windows
   around it that can recur and have no gram of a smaller hash. A context that its own task has already met in an earlier text is
   settled there, so a passage that fills a third of all texts costs one row a task.
3. Group the other contexts by gram and compare their windows exactly. Grams with very many
   contexts would not fit in one task, so those contexts are cut in two and grouped by the
   half-extended gram that all windows of a half hold. Only where that is very common too,
   windows are sorted by 128-bit hashes instead.

Each step's rows come from the texts again, so a lost executor costs a rerun of
its tasks and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import symbols
from quoteflow.llm.storage import checkpointed

BITMAP_BITS = 28
MOST_BITMAP_BITS = 31
BYTES_PER_BIT = 12
CODE_BITS = 40
PART_BITS = 12
REST_BITS = CODE_BITS - PART_BITS
TOUCHED_BITS = 20
NEIGHBOURS = 4
SEEN_CONTEXTS = 1 << 17
CROWD = 4096
CROWD_BITS = 24
_LAST = (1 << 63) - 1
_LEFT = np.uint64(0xA5A5A5A5A5A5A5A5)


class Rule(NamedTuple):
    """What counts as a repeat: windows of `window` symbols, compared from grams of
    `gram` symbols; `read` gives the symbols of a run of texts and their bounds by row;
    `compare` gets contexts side by side, which of their windows are whole, and the order
    of each window; it gives the first and last window of each context that has an equal
    one before it."""

    window: int
    gram: int
    read: Callable[[symbols.Texts], tuple[np.ndarray, np.ndarray]]
    compare: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    within_text: bool = False


def with_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id and text with a sort key (texts without an id come last) and a text
    key, which together tell rows apart even where ids repeat."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("place"), F.hash(text).alias("text_key"))


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


class Grams(NamedTuple):
    """Chosen grams: place and hash of each, where the windows begin and end in which it has
    the smallest hash, and the hashes of its extensions to either side by half of a window's
    other symbols (0 where those windows end before)."""

    at: np.ndarray
    code: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sides: np.ndarray


def chosen_grams(codes: np.ndarray, bounds: np.ndarray, rule: Rule) -> Grams:
    """The grams to compare from: at least one in every window."""
    if len(codes) < rule.window:
        none = np.zeros(0, np.int64)
        return Grams(none, np.zeros(0, np.uint64), none, none, np.zeros((2, 0), np.uint64))
    spread = symbols.byte_codes(codes) if codes.dtype == np.uint8 else symbols.mixed(codes.astype(np.uint64))
    sums = symbols.prefix_sums(spread)
    grams = symbols.gram_codes(sums, rule.gram)
    rank = (grams >> np.uint64(32)).astype(np.uint32)
    for back in range(1, rule.gram):
        over = bounds[1:] - back
        rank[over[(over >= 0) & (over < len(rank))]] = 0xFFFFFFFF
    width = rule.window - rule.gram + 1
    least = _sliding(np.minimum, rank, width)
    padded = np.zeros(len(rank) + width - 1, np.uint32)
    padded[width - 1 : width - 1 + len(least)] = least
    at = np.flatnonzero(_sliding(np.maximum, padded, width) == rank)
    row = np.searchsorted(bounds, at, "right") - 1
    inside = (at + rule.gram <= bounds[row + 1]) & (np.minimum(at + rule.window, bounds[row + 1]) - np.maximum(at - width + 1, bounds[row]) >= rule.window)
    at, row = at[inside], row[inside]
    low, high = np.maximum(at - width + 1, bounds[row]), np.minimum(at + rule.window, bounds[row + 1])
    for step in range(1, min(NEIGHBOURS, len(at) - 1) + 1):
        before, after = rank[at[:-step]], rank[at[step:]]
        low[step:] = np.where(before < after, np.maximum(low[step:], at[:-step] + 1), low[step:])
        high[:-step] = np.where(after < before, np.minimum(high[:-step], at[step:] + rule.gram - 1), high[:-step])
    more = width // 2
    first, last = np.maximum(at - more, low), np.minimum(at + rule.gram + more, high)
    left = np.where(at - first == more, symbols.run_codes(sums, first, at + rule.gram) ^ _LEFT, 0)
    right = np.where(last - at == more + rule.gram, symbols.run_codes(sums, at, last), 0)
    return Grams(at, grams[at], low, high, np.stack([left, right]) >> np.uint64(64 - CODE_BITS))


def _packed(codes: np.ndarray) -> pa.RecordBatch:
    """Hashes dealt into parts by their first bits and packed: four bytes hold the other
    bits. A hash that recurs among them is there twice, never more."""
    codes = np.sort(codes, axis=None)
    new = np.ones(len(codes), bool)
    new[2:] = codes[2:] != codes[:-2]
    codes = codes[new & (codes > 0)]
    cuts = np.searchsorted(codes, np.arange((1 << PART_BITS) + 1, dtype=np.uint64) << np.uint64(REST_BITS))
    filled = np.flatnonzero(np.diff(cuts))
    packed = (codes & np.uint64((1 << REST_BITS) - 1)).astype("<u4").tobytes()
    parts = [packed[4 * a : 4 * b] for a, b in zip(cuts[filled].tolist(), cuts[filled + 1].tolist())]
    return pa.RecordBatch.from_arrays([pa.array(filled), pa.array(parts, pa.binary())], ["part", "codes"])


def _gram_rows(rule: Rule) -> Callable:
    """The packed hashes of the grams' extensions in each run of texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in symbols.slices(batches, "text"):
            yield _packed(chosen_grams(*rule.read(part), rule).sides)

    return rows


def _recurring_bits(bitmap_bits: int) -> Callable:
    """For each part, a bit for every beginning of hashes in it: whether one of them occurs
    twice. The rows come sorted by part. One bit for each hash that a part can hold tells
    which came before, however many rows the part has."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << (REST_BITS - 6), np.uint64)
        marked = np.zeros(1 << (bitmap_bits - PART_BITS), bool)
        current, touched = -1, np.zeros(0, np.uint32)

        def finished() -> pa.RecordBatch:
            bits = np.packbits(marked, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([int(current)]), pa.array([bits])], ["part", "bits"])

        for batch in batches:
            parts = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.diff(parts, prepend=-1)).tolist()
            for start, stop in zip(starts, [*starts[1:], len(parts)]):
                packed = b"".join(batch.column(1).slice(start, stop - start).to_pylist())
                codes, counts = np.unique(np.frombuffer(packed, "<u4"), return_counts=True)
                cells = codes >> np.uint32(6)
                if parts[start] == current:
                    touched = slice(None)
                else:
                    if current >= 0:
                        yield finished()
                    seen[touched], marked[:] = 0, False
                    current, touched = parts[start], cells
                again = codes[(counts > 1) | is_set(seen, codes.astype(np.uint64))]
                marked[again >> np.uint32(CODE_BITS - bitmap_bits)] = True
                first = np.flatnonzero(np.diff(cells.astype(np.int64), prepend=-1))
                bits = np.uint64(1) << (codes & np.uint32(63)).astype(np.uint64)
                seen[cells[first]] |= np.bitwise_or.reduceat(bits, first)
        if current >= 0:
            yield finished()

    return rows


def bits_for(texts: DataFrame) -> int:
    """The size of the bitmap for these texts, as a power of two of bits: 256 MB at most."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max(BITMAP_BITS, int(size / BYTES_PER_BIT).bit_length()), MOST_BITMAP_BITS)


def recurring(packed: DataFrame, bits: int = BITMAP_BITS) -> np.ndarray:
    """A bitmap over beginnings of packed hashes in which every hash that occurs twice is marked."""
    parts = packed.repartition("part").sortWithinPartitions("part").mapInArrow(_recurring_bits(bits), "part long, bits binary").toArrow()
    marked = np.zeros((1 << PART_BITS, 1 << (bits - PART_BITS - 6)), np.uint64)
    for part, found in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        marked[part] = np.frombuffer(found, np.uint64)
    return marked.ravel()


def bitmap(slots: DataFrame, bits: int) -> np.ndarray:
    """2 ** bits bits, of which those are set that the only column names."""
    slot = F.col(slots.columns[0])
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    cells = slots.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marked = np.zeros(1 << (bits - 6), np.uint64)
    marked[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return marked


def is_set(marked: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (marked[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _recurs(marked: np.ndarray, grams: Grams) -> np.ndarray:
    """Whether the left and the right side of each gram are marked."""
    bits = (64 * len(marked)).bit_length() - 1
    return is_set(marked, grams.sides >> np.uint64(CODE_BITS - bits)) & (grams.sides > 0)


_PACKED = "part long, codes binary"
_OPEN = "gram long, place long, text_key int, at long, before int, context binary, start long, stop long"
_WINDOW_NAMES = ["place", "text_key", "at", "start", "stop", "code", "check"]
_NAMES = ["gram", "place", "text_key", "at", "before", "context", "start", "stop"]


def _merged(row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Where a new run begins among spans sorted by row and start."""
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] > stop[:-1])
    return np.flatnonzero(new)


def _cells(codes: np.ndarray, bits: int) -> np.ndarray:
    """The beginnings by which hashes of so many bits are counted."""
    return (codes >> np.uint64(bits - CROWD_BITS)).astype(np.int64)


def _crowd_rows(rule: Rule, marked, least: int) -> Callable:
    """How many recurring grams and extended grams of the task begin with the same bits, where
    at least `least` do."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CROWD_BITS, np.int32)
        for _, part in symbols.slices(batches, "text"):
            chosen = chosen_grams(*rule.read(part), rule)
            sides = _recurs(marked.value, chosen)
            for cell in _cells(chosen.code[sides.any(axis=0)], 64), _cells(chosen.sides[sides], CODE_BITS):
                np.add.at(counts, cell, 1)
        cells = np.flatnonzero(counts >= least)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells].astype(np.int64))], ["cell", "n"])

    return rows


def crowded(texts: DataFrame, rule: Rule, marked) -> np.ndarray:
    """The sorted beginnings of grams and extended grams that have more than CROWD contexts.
    Each way of comparing gives the same result, so tasks leave out their small counts."""
    counts = texts.select("text").mapInArrow(_crowd_rows(rule, marked, max(1, CROWD >> 9)), "cell long, n long")
    return np.sort(counts.groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") > CROWD).toArrow()["cell"].to_numpy())


class Places(NamedTuple):
    """Contexts to compare: the gram's place in the symbols, the hash to group by, and where
    the context begins and ends."""

    at: np.ndarray
    key: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _places(rule: Rule, chosen: Grams, sides: np.ndarray, crowds: np.ndarray, of_crowds: bool) -> Places:
    """Contexts that are too many for one task, or those that aren't.

    A window that reaches far to a side holds all of that side's extension, so it can't recur
    unless that does. Each window is in one half of a context."""
    far = rule.window - rule.gram
    near = far - (far + 1) // 2
    middle = chosen.at - (far + 1) // 2
    common = np.isin(_cells(chosen.code, 64), crowds)
    whole = sides.any(axis=0) & ~common & (not of_crowds)
    left, right = sides & common & (np.isin(_cells(chosen.sides, CODE_BITS), crowds) == of_crowds)
    found = [
        (whole, chosen.code >> np.uint64(64 - CODE_BITS), chosen.at - np.where(sides[0], far, near), chosen.at + rule.gram + np.where(sides[1], far, near)),
        (left, chosen.sides[0], chosen.at - far, middle + rule.window),
        (right, chosen.sides[1], middle + 1, chosen.at + rule.window),
    ]
    parts = []
    for keep, key, low, high in found:
        low, high = np.maximum(low, chosen.low), np.minimum(high, chosen.high)
        keep = keep & (high - low >= rule.window)
        parts.append((chosen.at[keep], key[keep], low[keep], high[keep]))
    places = Places(*map(np.concatenate, zip(*parts)))
    order = np.argsort(places.at, kind="stable")
    return Places(*(x[order] for x in places))


def _context_rows(rule: Rule, marked, crowds: np.ndarray, of_crowds: bool) -> Callable:
    """Contexts that are too many for one task, or those that aren't."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple[int, int]] = {}
        for batch, part in symbols.slices(batches, "text"):
            codes, bounds = rule.read(part)
            chosen = chosen_grams(codes, bounds, rule)
            at, keys, low, high = _places(rule, chosen, _recurs(marked.value, chosen), crowds, of_crowds)
            row = np.searchsorted(bounds, at, "right") - 1
            place, text_key = batch.column("place").to_numpy()[row], batch.column("text_key").to_numpy()[row]
            raw, width = codes.tobytes(), codes.itemsize
            contexts = [raw[a:b] for a, b in zip((low * width).tolist(), (high * width).tolist())]
            at_row, before = at - bounds[row], at - low
            settled = np.zeros(len(at), bool)
            for i, (context, key) in enumerate(zip(zip(contexts, before.tolist()), zip(place.tolist(), at_row.tolist()))):
                first = seen.get(context)
                if first is not None and (first < key if rule.within_text else first[0] < key[0]):
                    settled[i] = True
                elif first is None or key < first:
                    seen[context] = key
            if len(seen) > SEEN_CONTEXTS:
                seen = {}
            done = np.flatnonzero(settled)
            if len(done):
                start, stop = low[done] - bounds[row[done]], high[done] - bounds[row[done]]
                head = _merged(row[done], start, stop)
                tail = np.append(head[1:], len(done)) - 1
                n, of = len(head), done[head]
                yield pa.RecordBatch.from_arrays([pa.array(text_key[of].astype(np.int64)), pa.array(place[of]), pa.array(text_key[of]), pa.array(at_row[of]), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.array(start[head]), pa.array(stop[tail])], _NAMES)
            left = np.flatnonzero(~settled)
            n = len(left)
            yield pa.RecordBatch.from_arrays([pa.array(keys[left].view(np.int64)), pa.array(place[left]), pa.array(text_key[left]), pa.array(at_row[left]), pa.array(before[left].astype(np.int32)), pa.array([contexts[i] for i in left.tolist()], pa.binary()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], _NAMES)

    return rows


def _compared(table: pa.Table, rule: Rule, kind: np.dtype) -> pa.RecordBatch:
    """Spans of the rows of whole grams, sorted by gram, place and position."""
    context = table["context"].combine_chunks()
    settled = np.asarray(pc.is_null(context))
    place, text_key, at = (table[x].to_numpy() for x in ("place", "text_key", "at"))
    start, stop = (table[x].fill_null(0).to_numpy().copy() for x in ("start", "stop"))
    keep = settled.copy()
    rows = np.flatnonzero(~settled)
    if len(rows):
        gram, before = table["gram"].to_numpy()[rows], table["before"].fill_null(0).to_numpy()[rows]
        context = context.take(pa.array(rows))
        length = pc.binary_length(context).to_numpy().astype(np.int64) // kind.itemsize
        same = context.dictionary_encode().indices.to_numpy().astype(np.int64) * (rule.window + 1) + before
        _, first, of = np.unique(same, return_index=True, return_inverse=True)
        order = np.lexsort((first, gram[first]))
        first, of = first[order], np.argsort(order)[of]
        own = gram[first]
        alone = np.ones(len(first), bool)
        alone[1:] &= own[1:] != own[:-1]
        alone[:-1] &= own[1:] != own[:-1]
        low, high = np.full(len(first), rule.window), np.full(len(first), -1)
        among = np.flatnonzero(~alone)
        if len(among):
            wide = np.zeros((len(among), 2 * rule.window - rule.gram), kind)
            pick = first[among]
            flat = np.frombuffer(b"".join(context.take(pa.array(pick)).to_pylist()), kind)
            shift, size = rule.window - rule.gram - before[pick], length[pick]
            begins = np.cumsum(size) - size
            column = np.arange(len(flat)) - np.repeat(begins - shift, size)
            wide[np.repeat(np.arange(len(pick)), size), column] = flat
            offsets = np.arange(rule.window - rule.gram + 1)
            when = np.repeat(place[rows][pick][:, None], len(offsets), axis=1)
            if rule.within_text:
                begins = at[rows][pick][:, None] - (rule.window - rule.gram) + offsets
                when = (np.unique(when, return_inverse=True)[1].reshape(when.shape) << 32) + begins
            valid = (offsets >= shift[:, None]) & (offsets + rule.window <= (shift + size)[:, None])
            low[among], high[among] = rule.compare(wide, valid, when)
        later = place[rows] > place[rows][first][of]
        if rule.within_text:
            later |= np.arange(len(rows)) != first[of]
        whole_low = rule.window - rule.gram - before
        a = np.where(later, whole_low, low[of])
        b = np.where(later, whole_low + length - rule.window, high[of])
        begin = at[rows] - (rule.window - rule.gram)
        start[rows], stop[rows] = begin + a, begin + b + rule.window
        keep[rows] = b >= a
    return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (place, text_key, start, stop)], ["place", "text_key", "start", "stop"])


def _span_rows(rule: Rule, kind: np.dtype) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            gram = batch.column(0).to_numpy()
            begins = int(np.searchsorted(gram, gram[-1]))
            if begins or waiting and waiting[-1].column(0)[-1].as_py() != gram[0]:
                yield _compared(pa.Table.from_batches([*waiting, batch.slice(0, begins)]), rule, kind)
                waiting = []
            waiting.append(batch.slice(begins))
        if waiting:
            yield _compared(pa.Table.from_batches(waiting), rule, kind)

    return rows


class Windows(NamedTuple):
    """Windows of contexts: the row that each comes from, where it begins after the
    context's first symbol, and two hashes of its symbols."""

    owner: np.ndarray
    offset: np.ndarray
    code: np.ndarray
    check: np.ndarray


def _windows(context: pa.Array, rule: Rule, kind: np.dtype) -> Windows:
    codes = np.frombuffer(b"".join(context.to_pylist()), kind).astype(np.uint64)
    length = pc.binary_length(context).to_numpy().astype(np.int64) // kind.itemsize
    count = length - rule.window + 1
    owner = np.repeat(np.arange(len(length)), count)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    first = (np.cumsum(length) - length)[owner] + offset
    hashes = [symbols.gram_codes(symbols.prefix_sums(symbols.mixed(codes + np.uint64(salt))), rule.window)[first] if len(first) else np.zeros(0, np.uint64) for salt in (1, 1 << 40)]
    return Windows(owner, offset, *hashes)


def _packed_windows(rule: Rule, kind: np.dtype) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _packed(_windows(batch.column(0), rule, kind).code >> np.uint64(64 - CODE_BITS))

    return rows


def _can_recur(found: Windows, marked: np.ndarray) -> np.ndarray:
    return is_set(marked, found.code >> np.uint64(64 - BITMAP_BITS)) | (found.code >> np.uint64(64 - CODE_BITS) == 0)


def _meeting_rows(rule: Rule, kind: np.dtype, marked) -> Callable:
    """The contexts with a window that can recur, each with the smallest hash of those windows.
    Contexts that share a passage mostly have the same one, whatever stands before or after it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _windows(batch.column(4), rule, kind)
            twice = _can_recur(found, marked.value)
            least = np.full(batch.num_rows, np.iinfo(np.uint64).max)
            np.minimum.at(least, found.owner[twice], found.code[twice])
            keep = np.zeros(batch.num_rows, bool)
            keep[found.owner[twice]] = True
            yield batch.append_column("least", pa.array(least.view(np.int64))).filter(pa.array(keep))

    return rows


def _window_rows(rule: Rule, kind: np.dtype, marked) -> Callable:
    """The windows that can recur and have no equal one before them in their batch. For each
    context, a row without hashes spans the windows that do have one."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _windows(batch.column(4), rule, kind)
            twice = _can_recur(found, marked.value)
            owner, offset, code, check = (x[twice] for x in found)
            place, text_key, at, before = (batch.column(i).to_numpy() for i in range(4))
            begin = (at - before)[owner] + offset
            order = np.lexsort((begin, place[owner], check, code))
            owner, begin, code, check = owner[order], begin[order], code[order], check[order]
            new = np.ones(len(code), bool)
            new[1:] = (code[1:] != code[:-1]) | (check[1:] != check[:-1])
            first = np.maximum.accumulate(np.where(new, np.arange(len(code)), 0))
            later = place[owner] > place[owner[first]]
            if rule.within_text:
                later |= (place[owner] == place[owner[first]]) & (begin > begin[first])
            low, high = np.full(len(at), _LAST), np.full(len(at), -1)
            np.minimum.at(low, owner[later], begin[later])
            np.maximum.at(high, owner[later], begin[later])
            done, left = np.flatnonzero(high >= 0), owner[~later]
            spans = [*(x[done] for x in (place, text_key, at, low)), high[done] + rule.window]
            yield pa.RecordBatch.from_arrays([*map(pa.array, spans), *[pa.nulls(len(done), pa.int64())] * 2], _WINDOW_NAMES)
            ends = begin[~later] + rule.window
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (place[left], text_key[left], at[left], begin[~later], ends, code[~later].view(np.int64), check[~later].view(np.int64))], _WINDOW_NAMES)

    return rows


def _later_rows(within_text: bool) -> Callable:
    """Windows that have an equal one before them, from windows sorted by hashes and place.

    One key may go on from the sorted part before. Windows that might be its first keep
    their hashes, and a last row without `at` tells where the part's last key began."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = key = None
        for batch in batches:
            if not batch.num_rows:
                continue
            place, text_key, at, begin, code, check = (batch.column(i).to_numpy() for i in range(6))
            new = np.ones(len(code), bool)
            new[1:] = (code[1:] != code[:-1]) | (check[1:] != check[:-1])
            new[0] = key is None or key[:2] != (code[0], check[0])
            start = np.maximum.accumulate(np.where(new, np.arange(len(code)), -1))
            first_place, first_begin = (np.where(start < 0, key[i] if key else 0, x[start]) for i, x in ((2, place), (3, begin)))
            key = code[-1], check[-1], first_place[-1], first_begin[-1]
            head = head or (code[0], check[0])
            later = place > first_place
            if within_text:
                later |= (place == first_place) & (begin > first_begin)
            unsure = ~later & (code == head[0]) & (check == head[1])
            keep = later | unsure
            yield pa.RecordBatch.from_arrays([*(pa.array(x[keep]) for x in (place, text_key, at, begin)), *(pa.array(x[keep], mask=later[keep]) for x in (code, check))], ["place", "text_key", "at", "begin", "code", "check"])
        if key:
            code, check, place, begin = (pa.array([x], pa.int64()) for x in key)
            yield pa.RecordBatch.from_arrays([place, pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64()), begin, code, check], ["place", "text_key", "at", "begin", "code", "check"])

    return rows


def _crowd_spans(contexts: DataFrame, rule: Rule, kind: np.dtype) -> DataFrame:
    """Spans of contexts too many to compare in one task.

    Most of their windows are unique, or have an equal one before them in their own batch, as
    contexts are sorted by a window that they share. The others are sorted over all tasks by
    hashes and place, so a window is a repeat if one of the same hashes stands before it. A
    window that fills many tasks is split like any."""
    contexts = checkpointed(contexts)
    unsettled = contexts.where("context IS NOT NULL")
    marked = contexts.sparkSession.sparkContext.broadcast(recurring(unsettled.select("context").mapInArrow(_packed_windows(rule, kind), _PACKED)))
    columns = ["place", "text_key", "at", "before", "context"]
    meeting = unsettled.select(columns).mapInArrow(_meeting_rows(rule, kind, marked), "place long, text_key int, at long, before int, context binary, least long")
    order = ["least", "context", "place"]
    alike = meeting.repartitionByRange(*order).sortWithinPartitions(*order)
    met = checkpointed(alike.select(columns).mapInArrow(_window_rows(rule, kind, marked), "place long, text_key int, at long, start long, stop long, code long, check long"))
    columns = "place long, text_key int, at long, begin long, code long, check long"
    windows = met.where("code IS NOT NULL").select("place", "text_key", "at", F.col("start").alias("begin"), "code", "check")
    order = ["code", "check", "place", *(["begin"] if rule.within_text else [])]
    later = windows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_later_rows(rule.within_text), columns)
    spans = checkpointed(later.groupBy("place", "text_key", "at", "code", "check").agg(F.min("begin").alias("start"), (F.max("begin") + rule.window).alias("stop")))
    unsure, began = spans.where("code IS NOT NULL AND at IS NOT NULL").alias("own"), spans.where("at IS NULL").alias("began")
    before = F.col("began.place") < F.col("own.place")
    if rule.within_text:
        before |= (F.col("began.place") == F.col("own.place")) & (F.col("began.start") < F.col("own.start"))
    same = (F.col("own.code") == F.col("began.code")) & (F.col("own.check") == F.col("began.check"))
    columns = ["place", "text_key", "start", "stop"]
    found = spans.where("code IS NULL").select(columns).unionByName(unsure.join(began, same & before, "left_semi").select(columns))
    return found.unionByName(met.where("code IS NULL").select(columns)).unionByName(contexts.where("context IS NULL").select(columns))


def repeated_spans(texts: DataFrame, rule: Rule, kind: type) -> DataFrame:
    """Spans of symbols covered by windows that also start earlier: place, text_key,
    start, stop. Spans of one text may touch or overlap. `texts` comes from `with_keys`."""
    marked = texts.sparkSession.sparkContext.broadcast(recurring(texts.select("text").mapInArrow(_gram_rows(rule), _PACKED), bits_for(texts)))
    crowds = crowded(texts, rule, marked)
    contexts = lambda of_crowds: texts.select("text", "place", "text_key").mapInArrow(_context_rows(rule, marked, crowds, of_crowds), _OPEN)
    spans = contexts(False).repartition("gram").sortWithinPartitions("gram", "place", "at").mapInArrow(_span_rows(rule, np.dtype(kind)), "place long, text_key int, start long, stop long")
    return spans.unionByName(_crowd_spans(contexts(True), rule, np.dtype(kind))) if len(crowds) else spans


def texts_with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Each text with its sorted list of spans (null if it has none). Only texts that a
    bitmap of fixed size gives as touched are shuffled for the join."""
    spans = checkpointed(spans)
    key = F.xxhash64("place", "text_key")
    slot = F.shiftrightunsigned(key, 64 - TOUCHED_BITS)
    touched = bitmap(spans.select(slot), TOUCHED_BITS).tobytes()
    byte = F.conv(F.hex(F.substring(F.lit(touched), (F.shiftright(slot, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = F.call_function("getbit", byte, slot.bitwiseAND(F.lit(7)).cast("int")) == 1
    lists = spans.groupBy("place", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    columns = [*texts.columns, "spans"]
    joined = texts.where(hit).join(lists, ["place", "text_key"], "left").select(columns)
    return joined.unionByName(texts.where(~hit).withColumn("spans", F.lit(None).cast(lists.schema["spans"].dataType)))


def joined_spans(spans: list | None) -> list[tuple[int, int]]:
    """Sorted spans with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for span in spans or ():
        start, stop = span["start"], span["stop"]
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out
