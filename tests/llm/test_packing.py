"""Packing against the tokenizer itself, and the filling of sequences against its counts."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quoteflow.llm import packing, symbols
from quoteflow.llm.tokens import WordTokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["don't it's WE'LL 'tis a''s x'S!", "a,b;c!!'t ...'re", "É é é ≠ a≠b", "İstanbul ΣΑΣ ß", "１２ 12x3", "日本語 テスト　x", "x y​z", "<|endoftext|> mid<|startoftext|>dle <|StartOfText|>", "tab\tand\x0bvt\x0cff\rcr\x1cfs", "", None, "  ", "🙂🙂,a🙂!", "a" * 3000, "-'-a'-'s"]


def plain_ids(text):
    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids


def test_ids_are_the_tokenizers():
    encoder = WordTokens(TOKENIZER)
    for texts in (ODD, [t for t in ODD if "<|" not in (t or "")], ["The ING!! of"] * 2):
        found = encoder.encode(symbols.texts(pa.array(texts, pa.string())))
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == [plain_ids(t) for t in texts]


def test_filled_sequences_hold_each_piece_once():
    draw = random.Random(1)
    for size in (0, 1, 30, 3000, 400_000):
        counts = Counter()
        for _ in range(min(size, 3000)):
            counts[min(4096, int(draw.lognormvariate(6, 1.2)) + 1)] += max(1, size // 3000)
        filled = packing.fill_sequences(dict(counts))
        held = Counter()
        for copies, column in filled:
            assert copies > 0 and sum(column) <= 4096
            for length in column:
                held[length] += copies
        assert held == counts
        least = -(-sum(k * n for k, n in counts.items()) // 4096)
        assert sum(copies for copies, _ in filled) <= 1.01 * least + 1


def fewest(pieces, room):
    """The fewest sequences of `room` tokens, by trying every place for each piece."""
    best = len(pieces)

    def place(i, free):
        nonlocal best
        if len(free) >= best:
            return
        if i == len(pieces):
            best = len(free)
            return
        for k in {x: k for k, x in enumerate(free) if x >= pieces[i]}.values():
            place(i + 1, [*free[:k], free[k] - pieces[i], *free[k + 1 :]])
        place(i + 1, [*free, room - pieces[i]])

    place(0, [])
    return best


def test_small_cases_take_the_fewest_sequences():
    draw = random.Random(5)
    for _ in range(150):
        pieces = sorted((draw.randrange(1, 41) for _ in range(draw.randrange(1, 10))), reverse=True)
        filled = packing.fill_sequences(dict(Counter(pieces)), 40)
        assert sum(copies for copies, _ in filled) == fewest(pieces, 40), pieces


def test_wide_columns_are_used_where_no_narrow_ones_exist():
    filled = packing.fill_sequences({2080: 600, 1100: 600, 1060: 600, 930: 1200})
    assert sum(copies for copies, _ in filled) == 900


def test_rows_are_whole_and_gapless(spark, docs, folder_of):
    texts = [*ODD, "word " * 9000, "same text", "same text"]
    ids = [*range(len(texts) - 1), len(texts) - 2]
    rows = packing.pack_documents(spark, folder_of(docs(texts, ids))).collect()
    whole = defaultdict(list)
    for i, text in zip(ids, texts):
        whole[i].append([*plain_ids(text), 1])
    pieces = Counter()
    for i, versions in whole.items():
        for version in versions:
            for k, at in enumerate(range(0, len(version), 4096)):
                cut = version[at : at + 4096]
                pieces[i, k, at, len(cut), zlib.crc32(np.array(cut, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == pieces
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 4096
    assert packing.pack_documents(spark, folder_of(docs([]))).count() == 0
