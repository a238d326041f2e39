"""The manifest against the same tree built by hand."""

import hashlib
import zlib
from collections import defaultdict

import pytest

from quoteflow.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The last node over some nodes, and each node's siblings on the way as (before, after)."""
    proofs, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in own[k]:
                    proofs[leaf].append(("".join(nodes[run.start:k]), "".join(nodes[k + 1:run.stop])))
        own = [[leaf for k in run for leaf in own[k]] for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


def expected(docs):
    groups = defaultdict(list)
    for row in docs:
        groups[row["lang"]].append((row["doc_id"], leaf_of([row[c] for c in manifest.FIELDS]), row))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: climb([leaf for _, leaf, _ in sorted(groups[lang], key=lambda x: x[:2])]) for lang in langs}
    root, upper = climb([trees[lang][0] for lang in langs])
    out = []
    for lang, above in zip(langs, upper):
        for (doc_id, leaf, row), proof in zip(sorted(groups[lang], key=lambda x: x[:2]), trees[lang][1]):
            node = leaf
            if zlib.crc32(str(doc_id).encode()) % 3 == 0:
                lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"]) if row["text"] is not None else None
                node = leaf_of([lowered if c == "text" else row[c] for c in manifest.FIELDS])
            for before, after in proof + above:
                node = digest(before + node + after)
            siblings = digest("".join(a + b for a, b in proof + above))
            out.append((doc_id, leaf, trees[lang][0], root, siblings, node, node == root))
    return sorted(out)


LANGS = [None, "de", "", "é", "zz"]


@pytest.mark.parametrize("count,langs", [(1, 1), (8, 1), (9, 1), (150, 5), (73, 2), (70, 70)])
def test_matches_a_tree_built_by_hand(spark, folder_of, count, langs):
    lang = lambda i: LANGS[0 if i % 3 else i % langs] if langs <= 5 else f"l{i}"
    rows = [(i * 7 % 1000, [None, "", "Ünd A b", "low", "X" * 99][i % 5], lang(i), ["s", None][i % 2], [None, i][i % 2]) for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(5)
    found = manifest.prove_documents(spark, folder_of(docs))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect())) == expected(docs.collect())


def test_large_manifest_without_broadcasts(spark, folder_of, monkeypatch):
    monkeypatch.setattr(manifest, "LOOKED_UP_NODES", 0)
    docs = spark.range(1300).selectExpr("id AS doc_id", "'s' AS source", "IF(id < 1200, 'en', 'de') AS lang", "id AS n_chars", "CONCAT('Text ', id) AS text")
    found = manifest.prove_documents(spark, folder_of(docs))
    assert sorted(map(tuple, found.collect())) == expected(docs.collect())


def test_repeated_rows_clashing_names_and_no_rows(spark):
    leaves = spark.createDataFrame([("a", None, 1), ("a", None, 1), ("b", "g", 2)], "leaf string, group string, proof int")
    found = manifest.manifest(leaves.withColumnRenamed("proof", "tree"), []).collect()
    assert len(found) == 3 and {r["subroot"] for r in found} == {digest("aa"), "b"} and {r["root"] for r in found} == {digest(digest("aa") + "b")}
    assert manifest.manifest(leaves.limit(0), []).collect() == []
