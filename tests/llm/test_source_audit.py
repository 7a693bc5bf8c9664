"""Source divergences against a plain count of every term."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tradeflow.llm.source_audit import scaled_share, source_divergence


def _expected(rows, least, top):
    """All rows of the audit, from whole dictionaries and Python's integers."""
    texts = [tuple(x or "" for x in r) for r in rows]
    terms = [[("".join(c.lower() if c.isascii() else c for c in t)) for t in
              re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)] for text, _, _ in texts]
    docs, counts, langs = Counter(), defaultdict(Counter), defaultdict(set)
    for (_, lang, source), own in zip(texts, terms):
        langs[lang].add(source)
        counts[lang, source].update(own)
        docs.update((lang, t) for t in set(own))
    out = set()
    for lang, sources in langs.items():
        kept = [t for (l, t), n in docs.items() if l == lang and n >= least]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(own):
            total = sum(own[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (own[t] + 2) // total for t in kept}

        usual, by_source = shares(whole), {s: shares(counts[lang, s]) for s in sources}
        for s, p in by_source.items():
            pairs = [(sum((p[t] - q[t])**2 // (p[t] + q[t]) for t in kept), o) for o, q in by_source.items() if o != s]
            own = [((p[t] - usual[t])**2 // (p[t] + usual[t]), t) for t in kept if counts[lang, s][t] and p[t] > usual[t]]
            for part, values, most in (("pair", pairs, None), ("term", own, top)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
                out |= {(lang, s, part, item, value, k) for k, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("cells", [1 << 21, 7])
def test_divergences_match_a_plain_count(spark, cells):
    random = np.random.default_rng(4)
    names = ["the", "The", "ÄRGER", "ärger", "été", "x1y", "漢字", "a-b", "\x00end", "\U0001F600", "Zz", "of", "as", "to"]
    rows = [(" ".join(random.choice(names, random.integers(0, 30))), ["en", "de", None][k % 3], f"s{k % 7 % 4}")
            for k in range(150)]
    rows += [(None, "en", "silent"), ("", "", None), ("12 34", "fr", "alone"), (rows[0][0] * 300, "en", "s0"), rows[1], rows[1]]
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "text string, lang string, source string, n long, term string")
    found = source_divergence(docs, least_documents=10, top_terms=3, shard_cells=cells).collect()
    columns = ("lang", "source", "part", "item", "value", "rank")
    assert len(found) == len(set(found)) and {tuple(r[c] for c in columns) for r in found} == _expected(rows, 10, 3)


def test_no_documents_and_no_common_terms(spark):
    schema = "text string, lang string, source string"
    assert source_divergence(spark.createDataFrame([], schema)).count() == 0
    rare = source_divergence(spark.createDataFrame([("one", "en", "a"), ("two", "en", "b")], schema)).collect()
    assert {(r["source"], r["part"], r["item"], r["value"], r["rank"]) for r in rare} == {
        ("a", "pair", "b", 0, 1), ("b", "pair", "a", 0, 1)}


def test_shares_stay_exact_beyond_64_bits():
    part, whole = 3 * 10**14 + 7, 8 * 10**15 + 3
    assert scaled_share(np.array([part]), whole)[0] == 10**9 * part // whole
