"""Mixing documents to target weights with soft domain membership.

A classifier learned from labelled documents gives every document a posterior
over the domains. Each document then gets a rate, the expected number of times
it is used, such that the domains' expected word totals match their targets.
Rates start at 1 and move by projected gradient steps on the squared gap. All
documents share the step's few coefficients, so a step is one aggregation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.quality_rules import SPACES
from tradeflow.llm.storage import stored

# The classifier learns from at most this many documents of each domain and
# keeps at most this many words.
TRAINING_DOCUMENTS = 500
VOCABULARY = 20_000
# A text's words depend on each other: its evidence counts as so many words at most.
EVIDENCE_WORDS = 50.0
MAX_STEPS = 60
TOLERANCE = 1e-6


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                 lowest: float = 0.0, highest: float = float("inf")) -> DataFrame:
    """(doc_id, n_words, posterior map, rate) per distinct doc_id of docs (doc_id, text).

    labelled: (doc_id, domain) of some documents; domains that targets doesn't
    name and nulls are left out. targets: weight of each domain, any sum. With
    lowest 0 the expected number of words stays as it is. With lowest 1 no
    document is used less than once, and the total is the smallest that allows
    this. No document is used more than highest times; a domain with too few words
    then stays below its target.

    Rows with one doc_id are one document with all their words. Documents
    without words have rate 1 and the labels' shares as posterior. Domains
    without any words can't reach their target. Other columns are ignored.
    """
    names = sorted(targets)
    model, priors = _domain_words(docs, labelled.select("doc_id", "domain").where(F.col("domain").isin(names)), names)
    members = _posteriors(docs, model, priors)
    rate = _fit_rates(members, np.array([targets[n] for n in names], float), lowest, highest)
    posterior = F.map_from_arrays(F.array(*map(F.lit, names)), F.col("posterior"))
    return members.select("doc_id", "n_words", posterior.alias("posterior"), rate.alias("rate"))


def repeat_by_rate(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Rows of docs, each as often as its document's rate says: the whole part,
    and once more with the remaining part as probability (by a hash of doc_id)."""
    key = "_rate_doc_id"
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mixing")), F.lit(1 << 40)) / float(1 << 40)
    uses = rates.select(F.col("doc_id").alias(key),
                        (F.floor("rate") + F.when(chance < F.col("rate") - F.floor("rate"), 1).otherwise(0))
                        .cast("int").alias("_uses"))
    joined = docs.join(uses, docs["doc_id"].eqNullSafe(uses[key]))
    return joined.select(*[docs[c] for c in docs.columns],
                         F.explode(F.array_repeat(F.lit(0), F.col("_uses"))).alias("_use")).drop("_use")


def _words(docs: DataFrame) -> DataFrame:
    """(doc_id, word hash) per word; one null word for a text without any."""
    words = F.array_remove(F.split(F.lower("text"), SPACES), "")
    return docs.select("doc_id", F.explode_outer(words).alias("word")).select(
        "doc_id", F.when(F.col("word").isNotNull(), F.xxhash64("word")).alias("word"))


def _domain_words(docs: DataFrame, labelled: DataFrame, names: list[str]) -> tuple[DataFrame, list[float]]:
    """Log-likelihood of the most frequent words per domain, and log priors."""
    shares = {r["domain"]: r["n"] for r in labelled.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    total = sum(shares.values())
    priors = [float(np.log((shares.get(n, 0) + 1) / (total + len(names)))) for n in names]
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(TRAINING_DOCUMENTS))
    chosen = labelled.groupBy("domain", slot.alias("slot")).agg(F.min("doc_id").alias("doc_id"))
    # At most TRAINING_DOCUMENTS rows for each target.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "domain")), "doc_id")
    word = F.explode(F.array_remove(F.split(F.lower("text"), SPACES), ""))
    per_domain = [F.count(F.when(F.col("domain") == n, 1)).alias(f"c{k}") for k, n in enumerate(names)]
    counts = stored(texts.select("domain", word.alias("word")).groupBy(F.xxhash64("word").alias("word"))
                    .agg(F.count("*").alias("n"), *per_domain), "domain-word-counts")
    sums = counts.agg(F.count("*"), *[F.sum(f"c{k}") for k in range(len(names))]).first()
    totals = [0.5 * sums[0] + (sums[k + 1] or 0) for k in range(len(names))]
    likelihood = [F.log((F.col(f"c{k}") + 0.5) / F.lit(max(totals[k], 1.0))).alias(f"l{k}") for k in range(len(names))]
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).select("word", *likelihood)
    return stored(top, "domain-words"), priors


def _posteriors(docs: DataFrame, model: DataFrame, priors: list[float]) -> DataFrame:
    """(doc_id, n_words, posterior array) per doc_id."""
    domains = range(len(priors))
    # The word table has at most VOCABULARY rows.
    scored = _words(docs).join(F.broadcast(model), "word", "left").groupBy("doc_id").agg(
        F.count("word").alias("n_words"), F.count("l0").alias("known"), *[F.sum(f"l{k}").alias(f"l{k}") for k in domains])
    weight = F.least(F.lit(1.0), F.lit(EVIDENCE_WORDS) / F.greatest(F.col("known"), F.lit(1)))
    logs = F.array(*[F.coalesce(F.col(f"l{k}") * weight, F.lit(0.0)) + F.lit(priors[k]) for k in domains])
    odds = scored.select("doc_id", "n_words", logs.alias("logs")).select(
        "doc_id", "n_words", F.transform("logs", lambda x: F.exp(x - F.array_max("logs"))).alias("odds"))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    return stored(odds.select("doc_id", "n_words", total.alias("total"), "odds").select(
        "doc_id", "n_words", F.transform("odds", lambda x: x / F.col("total")).alias("posterior")), "domain-posteriors")


def _fit_rates(members: DataFrame, weights: np.ndarray, lowest: float, highest: float) -> Column:
    """The rate of a row of members, as an expression over its posterior.

    With A the words of each document times its posterior, the step for the
    gap g is A' M^-1 g in the metric of document lengths, where M is the
    domains' second moment: without bounds on the rate one step would close it.
    """
    size = len(weights)
    share = [F.col("posterior")[k] for k in range(size)]
    words = F.col("n_words").cast("double")
    row = members.agg(*[F.sum(words * share[i] * share[j]) for i in range(size) for j in range(size)]).first()
    moment = np.array([x or 0.0 for x in row]).reshape(size, size)
    current = moment.sum(axis=1)
    weights = weights / weights.sum()
    present = (current > 0) & (weights > 0)
    total = (current[present] / weights[present]).max(initial=0.0) if lowest else current.sum()
    target = np.where(current > 0, weights * total, 0.0)
    inverse = np.linalg.pinv(moment)
    rate = F.lit(1.0)
    for _ in range(MAX_STEPS):
        gap = target - current
        if np.abs(gap).max(initial=0.0) <= TOLERANCE * max(total, 1.0):
            break
        step = inverse @ gap
        moved = rate
        for k in range(size):
            moved = moved + share[k] * F.lit(float(step[k]))
        rate = F.when(F.col("n_words") > 0, F.least(F.greatest(F.lit(float(lowest)), moved), F.lit(float(highest)))).otherwise(F.lit(1.0))
        before, current = current, np.array([x or 0.0 for x in members.agg(
            *[F.sum(words * rate * share[k]) for k in range(size)]).first()])
        if np.abs(current - before).max() <= TOLERANCE * max(total, 1.0):
            break
    return rate
