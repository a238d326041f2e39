"""Both repeat removers against plain versions that look at every window."""

import hashlib
import random

import pytest

from quoteflow.llm import byte_repeats, repeats, word_repeats


def made_texts(seed: int) -> list[str | None]:
    """Made-up prose with whole copies, shared passages, edits and odd rows."""
    draw = random.Random(seed)
    some = lambda n: " ".join(draw.choice(["ab", "cde", "f", "ghij", "é", "kl\n", "mn", "o"]) + draw.choice("xyz") * draw.randrange(3) for _ in range(n))
    passage, copied = some(45), some(150)
    texts: list[str | None] = [some(draw.randrange(120)) for _ in range(25)]
    texts += [some(20) + " " + passage + " " + some(draw.randrange(30)) for _ in range(15)]
    texts += [copied] * 5 + [copied[:200] + "!" + copied[200:], copied[3:], "a" * 300, "a" * 90, "w " * 70, passage + " " + passage]
    texts += [None, "", " \n\t", "short"]
    draw.shuffle(texts)
    return texts


def plain_bytes(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = bytearray(len(data))
        for j, window in enumerate(own):
            if window in seen:
                gone[j : j + 50] = b"\1" * 50
        seen.update(own)
        runs = sum(1 for j in range(len(data)) if gone[j] and not (j and gone[j - 1]))
        out[i] = len(data), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()
    return out


def plain_words(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            if window in seen:
                gone[j : j + 20] = [True] * 20
            seen.add(window)
        out[i] = len(words), sum(gone), hashlib.sha256(b" ".join(w for w, g in zip(words, gone) if not g)).hexdigest()
    return out


@pytest.mark.parametrize("query, plain", [(byte_repeats.remove_repeated_bytes, plain_bytes), (word_repeats.remove_repeated_passages, plain_words)])
def test_against_every_window(spark, docs, folder_of, query, plain):
    texts = made_texts(3)
    found = {r[0]: tuple(r[1:]) for r in query(spark, folder_of(docs(texts).repartition(4))).collect()}
    assert found == plain(texts)
    assert any(row[1] for row in found.values())


@pytest.mark.parametrize("query, plain", [(byte_repeats.remove_repeated_bytes, plain_bytes), (word_repeats.remove_repeated_passages, plain_words)])
def test_common_grams_are_not_compared_in_one_task(spark, docs, folder_of, monkeypatch, query, plain):
    monkeypatch.setattr(repeats, "CROWD", 6)
    largest, compare = [], repeats._span_rows

    def counted(rule, kind):
        rows = compare(rule, kind)
        most = spark.sparkContext.accumulator(0)
        largest.append(most)

        def checked(batches):
            for batch in batches:
                grams = [x for x, context in zip(batch.column(0).to_pylist(), batch.column(5).to_pylist()) if context is not None]
                most.add(sum(grams.count(x) > 6 for x in set(grams)))
                yield from rows(iter([batch]))

        return checked

    texts = made_texts(4)
    folder = folder_of(docs(texts).repartition(4))
    assert {r[0]: tuple(r[1:]) for r in query(spark, folder).collect()} == plain(texts)
    monkeypatch.setattr(repeats, "_span_rows", counted)
    query(spark, folder).collect()
    assert [most.value for most in largest] == [0]


@pytest.mark.parametrize("query, plain", [(byte_repeats.remove_repeated_bytes, plain_bytes), (word_repeats.remove_repeated_passages, plain_words)])
def test_a_window_may_fill_many_tasks(spark, docs, folder_of, monkeypatch, query, plain):
    monkeypatch.setattr(repeats, "CROWD", 6)
    passage = " ".join(f"part{i}" for i in range(22))
    texts = [f"{i * 7919} {passage} {i * 104729}" for i in range(400)] + [f"{i} " + "w " * 60 + str(i) for i in range(40)]
    assert {r[0]: tuple(r[1:]) for r in query(spark, folder_of(docs(texts).repartition(4))).collect()} == plain(texts)


def test_equal_contexts_are_settled_before_their_windows_are_sorted(spark, docs, folder_of, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 6)
    made, later = spark.sparkContext.accumulator(0), repeats._later_rows

    def counted(within_text):
        rows = later(within_text)

        def checked(batches):
            for batch in rows(batches):
                made.add(sum(at is not None for at in batch.column(2).to_pylist()))
                yield batch

        return checked

    monkeypatch.setattr(repeats, "_later_rows", counted)
    passage = " ".join(f"part{i}" for i in range(12))
    texts = [f"{passage} {i % 40 * 104729} and {i % 40 * 7919} to the end of this made-up text" for i in range(160)]
    found = {r[0]: tuple(r[1:]) for r in byte_repeats.remove_repeated_bytes(spark, folder_of(docs(texts).repartition(8))).collect()}
    assert found == plain_bytes(texts)
    assert made.value < len(texts)


def test_windows_of_equal_passages_meet_before_they_are_sorted(spark, docs, folder_of, monkeypatch):
    """Made-up texts with different beginnings, one common line and one of thirty endings."""
    monkeypatch.setattr(repeats, "CROWD", 6)
    made, later = spark.sparkContext.accumulator(0), repeats._later_rows

    def counted(within_text):
        rows = later(within_text)

        def checked(batches):
            for batch in rows(batches):
                made.add(sum(at is not None for at in batch.column(2).to_pylist()))
                yield batch

        return checked

    monkeypatch.setattr(repeats, "_later_rows", counted)
    draw = random.Random(8)
    line, endings = " ".join(f"part{i}" for i in range(7)), [f"{draw.getrandbits(150):x}" for _ in range(30)]
    texts = [f"{draw.getrandbits(150):x} {line} {draw.choice(endings)}" for _ in range(600)]
    settings = {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = {r[0]: tuple(r[1:]) for r in byte_repeats.remove_repeated_bytes(spark, folder_of(docs(texts).repartition(8))).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == plain_bytes(texts)
    assert made.value < len(texts)


def test_the_bitmap_grows_with_the_texts(spark, docs, folder_of, monkeypatch):
    texts = made_texts(5)
    rows = docs(texts)
    monkeypatch.setattr(repeats, "BITMAP_BITS", 18)
    monkeypatch.setattr(repeats, "BYTES_PER_BIT", 1 / 64)
    size = sum(len((text or "").encode()) for text in texts)
    assert 2 ** repeats.bits_for(rows) > 64 * size > 2**18
    assert {r[0]: tuple(r[1:]) for r in byte_repeats.remove_repeated_bytes(spark, folder_of(rows)).collect()} == plain_bytes(texts)


def test_repeated_ids_and_no_rows(spark, docs, folder_of):
    text = " ".join(f"w{i}" for i in range(40))
    rows = byte_repeats.remove_repeated_bytes(spark, folder_of(docs([text, text, text, None], ids=[4, 4, None, None]))).collect()
    assert sorted((r.doc_id or -1, r.n_removed) for r in rows) == [(-1, 0), (-1, len(text)), (4, 0), (4, 0)]
    empty = folder_of(docs([]))
    assert byte_repeats.remove_repeated_bytes(spark, empty).count() == word_repeats.remove_repeated_passages(spark, empty).count() == 0


def test_large_groups_split_by_longer_prefixes(monkeypatch):
    import numpy as np

    monkeypatch.setattr(word_repeats, "GROUP_SUFFIXES", 10)
    suffixes = np.random.default_rng(1).integers(1, 3, (300, 6)).astype(np.uint32)
    groups = list(word_repeats.prefix_groups(suffixes, np.arange(300)))
    assert sorted(np.concatenate(groups)) == list(range(300))
    owner = {tuple(suffixes[i]): n for n, group in enumerate(groups) for i in group}
    assert all(owner[tuple(suffixes[i])] == n for n, group in enumerate(groups) for i in group)


def test_passages_that_differ_in_one_similar_word_stay(spark, docs):
    """Words are told apart by all 64 bits of their hash; these two agree in half of them."""
    texts = [" ".join(f"w{i}" if i != 7 else word for i in range(20)) for word in ("n33524", "n115014")]
    assert all(row["spans"] is None for row in word_repeats.repeated_word_spans(docs(texts)).collect())
