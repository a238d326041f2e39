"""Find personal data in documents, with DataFrame functions only.

Fixed patterns find mail addresses, network addresses, card and phone numbers. Other long
numbers and codes are candidates on which three labelers vote: one knows the usual forms,
one has a gazetteer of prefixes, one looks for telling words before the number.
Expectation-maximisation over the counts of vote patterns estimates how reliable each
labeler is. The resulting log-odds are the final classifier of candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import spans
from quoteflow.llm.storage import checkpointed

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MAIL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE = r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){7,}+|[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?"
KINDS = (*PATTERNS, "other")
FORMS = r"^(?:\(?[2-9][0-9]{2}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}.*)$"
PREFIXES = r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE|\(|0[1-9]|00[1-9])"
CUES = r"(?i)\b(?:phone|call|tel|mobile|fax|ssn|social security|iban|account|passport|licence|license|patient)\b[^\n]{0,15}$"
VOTERS = ("form", "prefix", "cue")
LEAST_CHANCE = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def with_fixed_kinds(docs: DataFrame, text_col: str) -> DataFrame:
    """The documents with a column of spans for each fixed kind."""
    size = lambda x: F.length(_digits(x["value"]))
    found = spans.with_matches(docs, text_col, PATTERNS)
    return found.withColumns({
        "ip": F.filter("ip", lambda x: x["value"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
        "card": F.filter("card", lambda x: (size(x) <= 19) & F.call_function("luhn_check", _digits(x["value"]))),
        "phone": F.filter("phone", lambda x: size(x).between(8, 15)),
    })


def with_candidates(docs: DataFrame, text_col: str) -> DataFrame:
    """Add `other`: candidates apart from the fixed kinds, each with its votes as text."""
    found = spans.with_matches(docs, text_col, {"other": CANDIDATE})
    found = found.withColumn("other", spans.apart(F.col("other"), F.concat(*PATTERNS)))

    def voted(x: Column) -> Column:
        before = F.substring(F.col(text_col), F.greatest(x["start"] - 29, F.lit(1)), F.least(x["start"], F.lit(30)))
        votes = F.concat(*(F.when(test, "1").otherwise("0") for test in (x["value"].rlike(FORMS), x["value"].rlike(PREFIXES), before.rlike(CUES))))
        return F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["stop"].alias("stop"), votes.alias("value"))

    return found.withColumn("other", F.transform("other", voted))


def labeler_chances(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """For each vote pattern the chance that a candidate with it is personal data.

    Expectation-maximisation of two classes in which labelers vote independently. One
    pseudo-count each keeps the start: a labeler fires on 80 % of personal data and on 5 %
    of other numbers, and one candidate in ten is personal."""
    yes, no, share = [0.8] * len(VOTERS), [0.05] * len(VOTERS), 0.1

    def chance(pattern: str) -> float:
        odds = math.log(share / (1 - share))
        for vote, p, q in zip(pattern, yes, no):
            odds += math.log(p / q) if vote == "1" else math.log((1 - p) / (1 - q))
        return 1 / (1 + math.exp(-odds))

    for _ in range(rounds):
        chances = {pattern: chance(pattern) for pattern in counts}
        personal = sum(n * chances[x] for x, n in counts.items())
        other = sum(counts.values()) - personal
        votes = [[x for x in counts if x[i] == "1"] for i in range(len(VOTERS))]
        yes = [(sum(counts[x] * chances[x] for x in own) + 8) / (personal + 10) for own in votes]
        no = [(sum(counts[x] * (1 - chances[x]) for x in own) + 0.5) / (other + 10) for own in votes]
        share = (personal + 1) / (personal + other + 10)
    return {f"{i:03b}": chance(f"{i:03b}") for i in range(1 << len(VOTERS))}


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document doc_id and a column of spans for each kind, `other` being the candidates
    that two labelers at least and the classifier take for personal data. Null and empty
    texts hold nothing; each row is searched by itself. Other columns are ignored."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = checkpointed(with_candidates(with_fixed_kinds(texts, "text"), "text").drop("text"))
    counts = {row["votes"]: row["count"] for row in found.select(F.explode("other.value").alias("votes")).groupBy("votes").count().collect()}
    personal = [votes for votes, chance in labeler_chances(counts).items() if chance >= LEAST_CHANCE and votes.count("1") > 1]
    return found.withColumn("other", F.filter("other", lambda x: x["value"].isin(personal)))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how much personal data of each kind it holds, and where."""
    found = personal_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(spans.listed(F.concat(*PATTERNS)), 256).alias("base_sha256"), spans.listed(F.concat(*KINDS)).alias("spans"))
