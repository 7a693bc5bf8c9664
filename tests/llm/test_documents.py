"""Document operators against brute force and known answers, on invented texts."""

import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradeflow.llm import language_model
from tradeflow.llm.language import UNKNOWN, language_predictions
from tradeflow.llm.language_model import language_model_scores
from tradeflow.llm.mixing import mixing_rates, repeat_by_rate
from tradeflow.llm.near_duplicates import near_duplicates, pruning_table
from tradeflow.llm.packing import fullest_combination, packed_documents, packing_plan
from tradeflow.llm.quality_classifier import quality_scores
from tradeflow.llm.quality_rules import POLICIES, fails, rule_ablation, rule_ledger
from tradeflow.llm.token_counts import allocate, section_token_counts

# Null, empty and blank texts, other white space, one word, an unknown script.
ODD = [None, "", "  \n\t ", " ", "one", "ONE", "a\x0bb\x0cc", "漢字", "x" * 3000]


def _words(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", folded) if w]


def _texts(seed, n, vocabulary="abcdefghijklmnop", longest=60):
    draw = random.Random(seed)
    names = [a + b for a in vocabulary for b in vocabulary]
    return [" ".join(draw.choices(names, k=draw.randint(1, longest))) for _ in range(n)]


def _docs(spark, texts):
    """Texts as documents, with further columns whose names operators use too."""
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, rep long, bucket string")


def _components(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_brute_force(spark, size):
    draw = random.Random(size)
    texts = _texts(1, 60) + ODD
    for base in texts[:12]:
        for _ in range(12):  # copies with up to a few changed words
            words = base.split()
            for _ in range(draw.randint(0, 4)):
                words[draw.randrange(len(words))] = "new" + str(draw.randint(0, 99))
            texts.append(" ".join(words))
    docs = _docs(spark, texts)
    found = {r["doc_id"]: r for r in near_duplicates(docs, size).collect()}
    sets = []
    for text in texts:
        w = _words(text)
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = _components(range(len(sets)), links)
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_pruning_leaves_certain_pairs():
    needed = pruning_table(80)
    assert list(needed) == sorted(needed) and needed[-1] < 0.8 * 128
    assert (np.diff(needed) >= 0).all()


def test_rules_match_brute_force(spark):
    texts = ODD + _texts(2, 30, "abc", 40) + ["a b\na b\n\na b\nc", "p q r s t " * 3, "# $a | b <c> " * 4]
    docs = _docs(spark, texts)
    ledger = rule_ledger(docs)
    for row in ledger.collect():
        text = texts[row["doc_id"]] or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
    ablation = {r["rule"]: r for r in rule_ablation(ledger, "base").collect()}
    assert set(ablation) == set(POLICIES["base"])
    assert sum(r["n_alone"] for r in ablation.values()) <= ledger.where(fails("base")).count()
    assert rule_ablation(ledger.limit(0), "base").first()["n_failed"] == 0


def test_quality_separates_unseen_documents(spark):
    good = _texts(3, 120)
    texts = good + [" ".join(w + "###" for w in t.split()) for t in good] + ODD
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 240, 2)] + [(5, None), (7, 1), (7, 0)],
                                   "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality_scores(docs, labels).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] > 0.5) == (i < 120) for i in range(1, 240, 2)]) > 0.95
    assert {r["score"] for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_language_of_unseen_documents(spark):
    texts = _texts(4, 80, "aeiou") + _texts(5, 80, "bcdfg")
    rows = [(i, t, ("vow" if i < 80 else "con") if i % 2 else None) for i, t in enumerate(texts + ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labelled = docs.where("doc_id < 160")
    found = {r["doc_id"]: r for r in language_predictions(docs.drop("lang"), labelled).collect()}
    assert np.mean([found[i]["lang_pred"] == ("vow" if i < 80 else "con") for i in range(0, 160, 2)]) > 0.95
    assert all(found[160 + i]["lang_pred"] == UNKNOWN and found[160 + i]["score"] == 0 for i in range(4))
    none = language_predictions(docs, labelled.where("lang = 'none'")).select("lang_pred").distinct().collect()
    assert [r[0] for r in none] == [UNKNOWN]


def test_language_model_baseline_and_total_probability(spark):
    texts = _texts(6, 60, "abcd") + ODD
    docs = _docs(spark, texts)
    training = docs.where("doc_id % 3 != 0")
    tokens = [[*_words(t), ""] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 3 for w in own)
    total = sum(counts.values())
    for row in language_model_scores(docs, training).collect():
        own = tokens[row["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    assert language_model_scores(docs, training.limit(0)).count() == len(texts)


@pytest.mark.parametrize("states, frequent", [(60_000, 1 << 21), (40, 1 << 21), (40, 30), (1, 0)])
def test_language_model_uses_every_context(spark, monkeypatch, states, frequent):
    monkeypatch.setattr(language_model, "STATES", states)
    monkeypatch.setattr(language_model, "FREQUENT_GRAMS", frequent, raising=False)
    texts = _texts(11, 40, "abcd") + ODD
    docs = _docs(spark, texts)
    symbols = [b"\n" * 5 + b"".join(w.encode() + b" " for w in _words(t)) + b"\n" for t in texts]
    counts = {}
    for i, own in enumerate(symbols):
        for at in range(5, len(own) if i % 3 else 0):
            for length in range(6):
                counts.setdefault(own[at - length:at], Counter())[own[at]] += 1

    def share(context, symbol):
        shorter = share(context[1:], symbol) if context else 1 / 256
        seen = counts.get(context)
        if not seen:
            return shorter
        return (max(seen[symbol] - 0.5, 0) + 0.5 * len(seen) * shorter) / seen.total()

    for row in language_model_scores(docs, docs.where("doc_id % 3 != 0")).collect():
        own = symbols[row["doc_id"]]
        assert row["score"] == pytest.approx(sum(math.log10(share(own[at - 5:at], own[at])) for at in range(5, len(own))), rel=1e-5)


def test_mixing_reaches_targets(spark):
    texts = _texts(7, 90, "aeiou") + _texts(8, 30, "bcdfg") + ODD
    docs = _docs(spark, texts)
    labelled = docs.select("doc_id", F.when(F.col("doc_id") < 90, "vow").when(F.col("doc_id") < 120, "con").alias("domain"))
    rates = mixing_rates(docs, labelled, {"vow": 1.0, "con": 1.0}).cache()
    got = {r["d"]: r["w"] for r in rates.select(F.explode("posterior").alias("d", "p"), "n_words", "rate").groupBy("d")
           .agg(F.sum(F.col("p") * F.col("n_words") * F.col("rate")).alias("w")).collect()}
    assert got["vow"] == pytest.approx(got["con"], rel=1e-3)
    assert rates.count() == len(texts) and rates.where("rate < 0").isEmpty()
    whole = mixing_rates(docs, labelled, {"vow": 1.0, "con": 1.0}, lowest=1.0)
    assert mixing_rates(docs, labelled, {"vow": 1.0, "con": 50.0}, lowest=1.0, highest=3.0).agg(F.max("rate")).first()[0] == 3
    used = repeat_by_rate(docs, whole)
    assert used.columns == docs.columns and used.select("doc_id").distinct().count() == len(texts)


def test_fullest_combination_is_the_best():
    draw = random.Random(9)
    for _ in range(60):
        counts = {draw.randint(1, 30): draw.randint(1, 3) for _ in range(5)}
        room = draw.randint(1, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = fullest_combination(counts, room)
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[length] for length, n in chosen.items())
    assert packing_plan({}).empty


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = _texts(10, 60) + ODD + ["Don't STOP, it's 12.5% Été!"]
    rows = packed_documents(_docs(spark, texts), path, with_ids=True, size=64).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(path), {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["ids_crc32"] == crc32(np.array(r["ids"], "<u4").tobytes())
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [x for r in own for x in r["ids"]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r["start"] for r in own] == [64 * k for k in range(len(own))]
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64
    assert packed_documents(_docs(spark, texts).limit(0), path).count() == 0


def test_section_tokens_add_up(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [*ODD, "a\n\n\nb c\n", "été\n漢字\nword", "no break"]
    docs = _docs(spark, texts)
    by_rule = {rule: section_token_counts(docs, path, rule).collect() for rule in ("first", "last", "share")}
    totals = {rule: Counter() for rule in by_rule}
    for rule, rows in by_rule.items():
        for r in rows:
            totals[rule][r["doc_id"]] += round(r["n_tokens"], 9)
            assert r["n_chars"] == len((texts[r["doc_id"]] or "").split("\n")[r["section"]]) + (
                r["section"] < (texts[r["doc_id"]] or "").count("\n"))
    for i in range(len(texts)):
        assert totals["first"][i] == totals["last"][i] == pytest.approx(totals["share"][i])
    assert list(allocate(np.array([2, 6]), np.array([0, 4, 6]), "share")) == [1.5, 0.5]
    assert list(allocate(np.array([2, 6]), np.array([0, 4, 6]), "first")) == [2, 0]


def test_pipeline_judges_texts_with_one_id_apart(spark, scratch):
    first, second, third = _texts(12, 3, longest=400)
    bad = "### $$ " * 40
    rows = [(1, first), (1, second), (1, second), (1, bad), (2, third), (3, third + " end"), (4, ""), (4, " "),
            (None, first), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    single = corpus_pipeline.near_duplicate_removal(spark, docs, "").collect()
    # Rows without a doc_id are documents like others: copies of the first one go.
    assert sorted(r["doc_id"] or 0 for r in single if r["text"] not in (third, third + " end")) in ([1, 1, 1, 4], [0, 1, 1, 4])
    assert {r["text"] for r in single if r["doc_id"] in (1, None)} == {first, second, bad}
    assert len(single) == 5
    good = docs.where(F.col("doc_id") == 1)
    assert {r["text"] for r in corpus_pipeline.quality_rules(spark, good, "").collect()} == {first, second}
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.quality_classifier(spark, good, scratch).columns == docs.columns
