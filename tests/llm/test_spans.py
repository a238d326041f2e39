"""Secrets and personal data, all of them made up for these tests, against plain searches."""

import hashlib
import random
import re

from quoteflow.llm import personal_data, secrets

HEX = "0123456789abcdef" * 3
RANDOM = "q7Zx9Kp2Vb4Tn8Lw3Rj6Hs5Dg1Fy0Mc"
ODD = [None, "", "é" * 9 + "🙂", "x" * 5000]


def digest(found):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in found).encode()).hexdigest()


def plain_secrets(text):
    rules = [
        ("assign", r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?i:passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 32),
    ]
    found = [(m.start(), k, m.end()) for k, (_, p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m)]
    return [(rules[k][0], a, b) for a, k, b in sorted(found)]


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_personal(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, p, ok in rules for m in re.finditer(p, text or "") if ok(m)]


def mixed(parts, seed, n=150):
    draw = random.Random(seed)
    return ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 12))) for _ in range(n)] + ODD


def test_secrets_against_a_plain_search(spark, docs, folder_of):
    parts = ["password", "Token", "api_key", "APIKEY", '"', "'", " ", "=", ": ", "short", "longer.value/1", "AKIA", "ABCDEFGH1234", HEX, HEX[:31], "é", "🙂", "\n", "PASSWD"]
    texts = mixed(parts, 1)
    rows = {r.doc_id: r for r in secrets.find_secrets(spark, folder_of(docs(texts))).collect()}
    for i, text in enumerate(texts):
        expected = plain_secrets(text)
        assert rows[i].base_sha256 == digest(expected), text
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [sum(k == kind for k, _, _ in expected) for kind in ("assign", "access", "hex")]
        assert {f"{k}:{a}:{b}" for k, a, b in expected} <= set(rows[i].spans.split(","))


def test_models_tell_random_strings_from_identifiers(spark, docs):
    words = "customer identifier connection between services returns another response with configuration parameters internal_handler_name"
    texts = [f"password = {HEX} {words}"] + [words] * 5 + [f"see {RANDOM} there", "the connection-handler-parameter-service2 name", None, ""]
    table = docs(texts)
    clean = secrets.without_secrets(table).orderBy("doc_id").collect()
    assert clean[0].text == f"[secret] {words}" and clean[0].n_chars == len(clean[0].text)
    assert clean[6].text == "see [secret] there"
    assert [r.text for r in clean[1:6] + clean[7:]] == texts[1:6] + texts[7:]
    assert secrets.without_secrets(docs([])).columns == table.columns


def test_personal_data_against_a_plain_search(spark, docs, folder_of):
    parts = ["a.b", "@", "mail", ".com", "-x", "_", " ", "1.2.3.4", ".", "300", "007", "4111111111111111", "4111 1111-1111 1111", "12", "+", "+1 (555) 010-9999", "(", "é", "\n", "🙂"]
    texts = mixed(parts, 2, 300)
    rows = {r.doc_id: r for r in personal_data.find_personal_data(spark, folder_of(docs(texts))).collect()}
    for i, text in enumerate(texts):
        expected = plain_personal(text)
        assert rows[i].base_sha256 == digest(expected), text
        assert [rows[i].n_email, rows[i].n_ip, rows[i].n_card, rows[i].n_phone] == [sum(k == kind for k, _, _ in expected) for kind in personal_data.PATTERNS]


def test_candidates_need_agreeing_labelers(spark, docs):
    texts = ["call me: (555) 010-9999 today", "order 5550109999123 shipped", "my iban: DE00 1234 5678 9012 3456 00 ok"] + [f"number {i}0000000{i}" for i in range(10, 60)]
    rows = {r.doc_id: r for r in personal_data.personal_spans(docs(texts)).collect()}
    assert [i for i in rows if rows[i].other] == [0, 2]
