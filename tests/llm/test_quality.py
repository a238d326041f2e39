"""Quality counts against plain versions, on made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa

from quoteflow.llm import quality, symbols


def plain(text, least=4):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    again = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    longest = []
    for i in range(len(words)):
        best = 0
        for j in range(len(words)):
            k = 0
            while i != j and i + k < len(words) and j + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            best = max(best, k)
        longest.append(best)
    covered = {i + j for i, n in enumerate(longest) if n >= least for j in range(n)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), len(covered), max(longest, default=0)]


def made_texts():
    draw = random.Random(4)
    some = lambda n, of="abcde": " ".join(draw.choice(of) for _ in range(n))
    texts = [some(draw.randrange(60), "abcdefghijklmnopqrst") for _ in range(30)] + [some(50) for _ in range(5)]
    line = "é line of text here\n"
    return [*texts, line * 4 + "\n\n \n" + line, "x " * 65, "\n", None, "", " #*$%&|<> é€🙂 \x1c", "a\rb\x0bc\x0cd", "end\n", "\nend\nend"]


def test_counts_against_plain_versions():
    texts = made_texts()
    found = np.stack(quality.measures(symbols.texts(pa.array(texts, pa.string())), 4), axis=1).tolist()
    assert found == [plain(t) for t in texts]


def test_verdicts(spark, docs, folder_of):
    clean = " ".join(f"word{i}" for i in range(300))
    phrases = " ".join(f"one two three four {i}" for i in range(40))
    texts = [clean, phrases, "few words", None, clean + " " + "so " * 250, clean]
    rows = {r.doc_id: r for r in quality.judge_quality(spark, folder_of(docs(texts))).collect()}
    assert [rows[i].base_failed for i in range(6)] == [False, False, True, True, True, False]
    assert [rows[i].kept for i in range(6)] == [True, False, False, False, False, True]
    kept = quality.of_good_quality(docs(texts, ids=[0, 1, 2, 3, 4, None]))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "None"]
    assert kept.columns == docs([]).columns and quality.of_good_quality(docs([])).count() == 0
