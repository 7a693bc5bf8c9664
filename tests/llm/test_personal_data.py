"""Personal data against plain patterns, and terms that give it away. All names,
addresses and numbers are made up for the tests."""

import random
import re
import time

import pytest

from tradeflow.llm.personal_data import KINDS, disclosing_terms, pattern_spans, personal_data, sanitised_texts

SCHEMA = "doc_id long, text string, kind int, row string"


def _plain_spans(text):
    """Leftmost matches of simple patterns, then their conditions."""
    def luhn(digits):
        total = 0
        for k, d in enumerate(reversed(digits)):
            d = int(d) * (1 + k % 2)
            total += d - 9 if d > 9 else d
        return total % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind in KINDS for m in re.finditer(rules[kind][0], text) if rules[kind][1](m[0])]


def test_patterns_match_plain_ones():
    draw = random.Random(1)
    parts = ["a", "Z", "ü", "1", "25", "0", "300", ".", ".", "@", "@", "-", " ", "+", "(", ")", "_", "%", "\n",
             "4111111111111111", "4111 1111 1111 1111", "+1 (555) 010-9999", "10.0.0.255", "anna@mail.example"]
    for _ in range(30_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        assert pattern_spans(text) == _plain_spans(text), text


def test_long_runs_are_read_once():
    begun = time.perf_counter()
    for run in ("a", "1", "@", "a@", "1.", "+1", "+", "1 ", "."):
        pattern_spans(run * (300_000 // len(run)))
    assert time.perf_counter() - begun < 10


def _corpus():
    """Anna Berg's address beside that name in texts of their own, 'mail' in all
    of them, and one copied text with another address."""
    draw = random.Random(2)
    words = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in "nrstx"]
    texts = [" ".join(draw.choices(words, k=60)) + f" mail to Berg at a.berg@mail.example now. {draw.choice(words)}" for _ in range(8)]
    texts += [" ".join(draw.choices(words, k=60)) + " mail" for _ in range(40)]
    copied = " ".join(draw.choices(words, k=200)) + " quixote c.doe@mail.example " + " ".join(draw.choices(words, k=30))
    texts += [f"{copied} {word}" for word in words[:9]]
    return [*texts, "Überall: Berg!", "Iceberg", None, "", texts[0], texts[0]]


def test_names_beside_addresses_are_found_everywhere(spark):
    texts = _corpus()
    rows = [(i if i else None, t, 1, "x") for i, t in enumerate(texts)] + [(5, texts[5], 1, "x")]
    found = personal_data(spark.createDataFrame(rows, SCHEMA), with_text=True).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in found) == sorted((r[0] or 0, r[1] or "") for r in rows)
    for r in found:
        text = r["text"] or ""
        assert [tuple(s) for s in r["base"]] == _plain_spans(text)
        added = {text[s["start"]:s["end"]] for s in r["spans"][len(r["base"]):]}
        assert "Berg" in added if re.search(r"\bBerg\b", text) else not added
        assert not added & {"mail", "quixote", "example"}


def test_sanitised_texts(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate(_corpus())]
    found = {r["doc_id"]: r["text"] for r in sanitised_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any("Berg" in (t or "") or "@" in (t or "") for t in found.values())
    assert "[email]" in found[0] and "Iceberg" in found.values() and None in found.values()


@pytest.mark.parametrize("texts", [[], [None, "", "plain words"], ["one a@b.example"]])
def test_nothing_discloses(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    assert disclosing_terms(docs).count() == 0
    assert [len(r["spans"]) for r in personal_data(docs).orderBy("doc_id").collect()] == [t.count("@") if t else 0 for t in texts]
