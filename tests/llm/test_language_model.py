"""The model on made-up texts with an order that can be learnt."""

import math
import random

import pyarrow as pa
import pytest

from quoteflow.llm import language_model, symbols


def test_ordered_texts_score_above_shuffled_ones(spark, docs):
    draw = random.Random(6)
    cycle = [f"w{i}" for i in range(12)]
    ordered = [" ".join(cycle[(start + i) % 12] for i in range(60)) for start in [draw.randrange(12) for _ in range(600)]]
    held_out = ordered[0].split()
    draw.shuffle(held_out)
    texts = ordered + [" ".join(held_out), None, "", "once"]
    rows = {r.doc_id: r for r in language_model.scored(docs(texts).repartition(3)).collect()}
    assert rows[0].mean_log_likelihood > -1 > rows[600].mean_log_likelihood + 1
    assert rows[601].log_likelihood == rows[602].n_words == 0 and rows[601].mean_log_likelihood is None
    assert rows[603].n_words == 1 and len(rows) == 604
    assert language_model.scored(docs([])).count() == 0


def test_each_round_trains_on_every_word(spark, docs):
    """Made-up texts: a long one, short ones and empty ones."""
    texts = docs([" ".join(f"w{i % 50}" for i in range(20_000)), "one two", "three", "", None]).repartition(2).select("text")
    known = language_model.vocabulary(language_model.word_counts(texts))
    weights = spark.sparkContext.broadcast(language_model.first_weights(known.groups))
    rows = texts.mapInArrow(language_model._round(known, weights), "block long, seen long, weights binary")
    assert sum(r.seen for r in rows.where("block = 0").collect()) == 20_003


def test_rare_words_of_one_class_differ_by_their_counts(spark, docs):
    """Made-up words, of which two share a class and occur four times and once."""
    frequent = " ".join(f"often{i}" for i in range(256))
    words = [f"rare{i}" for i in range(100)]
    classes = language_model._classes(language_model._words(symbols.texts(pa.array([" ".join(words)]))).code).tolist()
    one, other = next((a, b) for a in range(100) for b in range(a) if classes[a] == classes[b])
    texts = [frequent] * 6 + [words[one]] * 4 + [words[other]]
    rows = {r.doc_id: r.log_likelihood for r in language_model.scored(docs(texts).repartition(3)).collect()}
    assert rows[6] == rows[9] and rows[6] - rows[10] == pytest.approx(math.log(4))


def test_vocabulary_grows_with_the_distinct_words(spark):
    counts = lambda n: spark.range(n).selectExpr("xxhash64(id) code", "id + 1 n")
    small, large = (language_model.vocabulary(counts(n)) for n in (1000, 200_000))
    assert len(small.codes) == small.frequent == 256 and len(large.codes) == large.frequent == 22**2
