"""Fingerprints and groups against plain versions that compare every pair."""

import random

import numpy as np
import xxhash

from quoteflow.llm import near_copies
from quoteflow.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes):
    label = {x: x for x in codes}
    find = lambda x: x if label[x] == x else find(label[x])
    for a in codes:
        for b in codes:
            if a < b and (a ^ b).bit_count() <= 4:
                label[find(a)] = find(b)
    return {x: find(x) for x in codes}


def test_groups_against_all_pairs(spark, docs, folder_of):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeÉfGh") for _ in range(draw.randrange(1, 6)))
    texts = [" ".join(word() for _ in range(draw.randrange(1, 60))) for _ in range(60)]
    for base in texts[:12]:
        words = (base + " ").split() * 6
        texts.append(" ".join(words))
        for _ in range(4):
            words[draw.randrange(len(words))] = word()
            texts.append("\n".join(words))
    texts += [None, "", " \t", "one", "ONE"]
    found = near_copies.group_near_copies(spark, folder_of(docs(texts).repartition(3))).collect()
    codes = [plain_fingerprint(t) for t in texts]
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == dict(enumerate(codes))
    root = plain_groups(set(codes))
    first = {}
    for i, code in enumerate(codes):
        first.setdefault(root[code], i)
    assert {r.doc_id: r.component_id for r in found} == {i: first[root[c]] for i, c in enumerate(codes)}
    assert len(set(first.values())) < len(texts) - 20


def test_a_dense_file_is_split_and_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "FILE_SIZE", 16)
    draw = random.Random(2)
    centre = draw.getrandbits(63)
    codes = {centre ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for _ in range(150)} | {draw.getrandbits(63) for _ in range(50)}
    table = spark.createDataFrame([(c,) for c in codes], "code long")
    files = near_copies._files(table).repartition("key", "one", "two").sortWithinPartitions("key", "one", "two")
    links = files.select("key", "one", "two", "half", "code").mapInArrow(near_copies._links(4), "a long, b long").collect()
    assert all((r.a ^ r.b).bit_count() <= 63 for r in links)
    joined = {c: c for c in codes}
    find = lambda x: x if joined[x] == x else find(joined[x])
    for r in links:
        joined[find(r.a)] = find(r.b)
    sets = lambda of: {frozenset(c for c in codes if of(c) == root) for root in map(of, codes)}
    expected = plain_groups(codes)
    assert sets(find) == sets(expected.__getitem__)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).selectExpr("id as a", "id - 1 as b").union(spark.sql("select 100L, 101L union all select 7L, 7L"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(60)} | {100: 100, 101: 100}


def test_one_document_of_each_group_stays(spark, docs):
    text = " ".join(f"w{i}" for i in range(50))
    rows = docs([text, text, text, "other words here entirely", None, ""], ids=[5, 3, 3, 9, None, 8])
    kept = near_copies.one_of_each_group(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 8, 9]
    assert near_copies.one_of_each_group(docs([])).count() == 0
