"""Token counts from chunks against those of whole texts."""

import os
import random

import pytest

from quoteflow.llm import token_counts

PARTS = ["a", "ab", " ", "  ", "the ", "é", "😀", "漢", "\n", "\t", "▁", "1", ".", "aaaa", "　", "<0x41>", "<s>", "\x00", "ing"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_chunks_give_the_tokens_of_the_whole_text(model):
    counter, chance = token_counts.TokenCounter(model, chunk=150, overlap=4), random.Random(5)
    for _ in range(600):
        some = chance.sample(PARTS, chance.randint(1, 5))
        text = "".join(chance.choice(some) for _ in range(chance.choice([160, 400, 1500])))
        assert counter.count_long(text) == len(counter.processor.encode(text)), text


def test_overlap_widens_where_chunks_disagree(model):
    counter = token_counts.TokenCounter(model, chunk=1000, overlap=4)
    text = "a" * 50_003
    left, right = token_counts.Chunk(counter, text, 0, 1000), token_counts.Chunk(counter, text, 997, 2000)
    assert token_counts.common_token(left, right) is None
    assert counter.count_long(text) == len(counter.processor.encode(text))


def test_stored_documents(spark, docs, folder_of, model):
    texts = [None, "", " ", "Two words", "Two words", "é" * 70_000, "word " * 30_000, "<s>"]
    found = token_counts.count_tokens(spark, folder_of(docs(texts))).orderBy("doc_id").collect()
    whole = token_counts.TokenCounter(model).processor
    for row, text in zip(found, texts, strict=True):
        tokens = len(whole.encode(text or ""))
        assert tuple(row)[1:] == (len((text or "").encode()), tokens, tokens > 4096)


def test_other_columns_stay_and_no_rows_are_fine(spark, docs, model):
    table = docs(["a b"]).withColumnRenamed("n_chars", "n_tokens")
    found = token_counts.with_token_counts(table, model)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_tokens"] and found.first()["n_tokens"] == 2
    assert token_counts.with_token_counts(table.limit(0), model).collect() == []
