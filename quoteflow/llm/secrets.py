"""Find passwords, keys and tokens in documents, with DataFrame functions only.

Fixed patterns find assigned secrets, cloud access keys and long hexadecimal strings. Other
long tokens are judged by two character Markov models, one of random strings and one of
ordinary identifiers: the mean log-likelihood ratio of a token's character pairs decides.
"""

from __future__ import annotations

import json
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import spans

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}"}
KINDS = (*PATTERNS, "random")
LONG_TOKEN = "[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
TRAINING_TEXTS = 500
TRAINING_SECRETS = 5000
LEAST_RATIO = 1.0


def with_fixed_kinds(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with a column of spans for each fixed kind. An assigned value needs 8
    characters; a shorter one is passed over together with its match."""
    found = spans.with_matches(docs, text_col, PATTERNS)
    long_enough = F.filter("assign", lambda x: F.length(F.regexp_extract(x["value"], ASSIGN, 2)) >= 8)
    return found.withColumn("assign", long_enough)


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Training tokens with `secret`: values found by the fixed patterns, and the words of
    documents. Both are bounded samples by hash order: TRAINING_SECRETS, TRAINING_TEXTS."""
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    values = with_fixed_kinds(texts).select(F.explode(F.concat("assign", "access", "hex")).alias("span")).select(F.coalesce(F.nullif(F.regexp_extract("span.value", ASSIGN, 2), F.lit("")), "span.value").alias("token"))
    values = values.distinct().orderBy(F.xxhash64("token"), "token").limit(TRAINING_SECRETS).withColumn("secret", F.lit(True))
    few = texts.orderBy(F.xxhash64("text"), "text").limit(TRAINING_TEXTS)
    words = few.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z][A-Za-z_-]{4,}"), F.lit(0))).alias("token"), F.lit(False).alias("secret"))
    return values.unionByName(words)


def trained_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, random over ordinary, from labelled
    tokens (token, secret). With few samples the random model leans to equal chances and
    the ordinary one to the frequencies of single characters."""
    at = F.sequence(F.lit(1), F.length("token") - 1)
    pairs = samples.where(F.length("token") > 1).select("secret", F.explode(F.transform(at, lambda i: F.substring("token", i, F.lit(2)))).alias("pair"))
    known = pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$"))
    counts: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}
    for row in known.groupBy("secret", "pair").count().collect():
        counts[row["secret"]][row["pair"]] = row["count"]
    firsts = {label: Counter() for label in counts}
    for label, own in counts.items():
        for pair, count in own.items():
            firsts[label][pair[0]] += count
    size, total = len(ALPHABET), sum(firsts[False].values())

    def chance(label: bool, pair: str, prior: float, single: float) -> float:
        return (counts[label][pair] + prior * single) / (firsts[label][pair[0]] + prior)

    single = {b: (firsts[False][b] + 1) / (total + size) for b in ALPHABET}
    return [math.log(chance(True, a + b, 1000, 1 / size) / chance(False, a + b, 20, single[b])) for a in ALPHABET for b in ALPHABET]


def _mean_ratio(token: Column, ratios: list[float]) -> Column:
    table = F.from_json(F.lit(json.dumps([round(x, 4) for x in ratios])), "array<double>")
    place = lambda i: F.call_function("instr", F.lit(ALPHABET), F.substring(token, i, F.lit(1)))
    total = F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0), lambda sum_, i: sum_ + F.get(table, (place(i) - 1) * len(ALPHABET) + place(i + 1) - 1))
    return total / (F.length(token) - 1)


def with_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text") -> DataFrame:
    """The documents with a column for each fixed kind and `random`: long tokens outside of
    those, with letters and digits, whose pairs look random. Nulls hold nothing."""
    text = f"{text_col}_searched"
    found = with_fixed_kinds(docs.withColumn(text, F.coalesce(F.col(text_col), F.lit(""))), text)
    found = spans.with_matches(found, text, {"random": LONG_TOKEN}).drop(text)
    mixed = lambda x: x["value"].rlike("[0-9]") & x["value"].rlike("[A-Za-z]")
    others = spans.apart(F.filter("random", mixed), F.concat(*PATTERNS))
    return found.withColumn("random", F.filter(others, lambda x: _mean_ratio(x["value"], ratios) > LEAST_RATIO))


def without_secrets(docs: DataFrame) -> DataFrame:
    """The documents with each secret replaced by [secret], and n_chars to match. Documents
    without secrets, null texts and repeated rows come back as they are."""
    inner = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    found = with_secrets(inner, trained_ratios(labelled_samples(docs))).withColumn("spans", spans.in_order(F.concat(*KINDS), KINDS))
    text = F.when(F.size("spans") > 0, spans.masked(F.col("text"), F.col("spans"), "[secret]")).otherwise(F.col("text"))
    changed = found.select("row", (F.size("spans") > 0).alias("changed"), text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("changed"), F.length("text").cast("long")).otherwise(F.col("row")["n_chars"]) if "n_chars" in docs.columns else None}
    return changed.select(*((F.col("row")[name] if new.get(name) is None else new[name]).alias(name) for name in docs.columns))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many secrets of each kind it holds, and where."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs, trained_ratios(labelled_samples(docs)))
    fixed = spans.listed(spans.in_order(F.concat(*PATTERNS), KINDS))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(fixed, 256).alias("base_sha256"), spans.listed(spans.in_order(F.concat(*KINDS), KINDS)).alias("spans"))
