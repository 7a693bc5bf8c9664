"""The document queries' own columns: which rows models don't learn from, and
what the thresholds make of scores."""

import os
from zlib import crc32

from tradeflow.llm import queries
from tradeflow.llm.personal_data import pattern_spans

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _rest(row, parts):
    return crc32(str(row["doc_id"]).encode()) % parts


def test_quality_and_rules(spark):
    found = queries.document_quality(spark, FOLDER).collect()
    assert all(r["held_out"] == (_rest(r, 5) == 0) and r["predicted"] == (r["score"] >= 0.3) for r in found)
    assert len({r["predicted"] for r in found}) == 2 and all(0 <= r["score"] <= 1 for r in found)
    rules = queries.document_rules(spark, FOLDER).collect()
    assert len(rules) == len(found)
    for r in rules:
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_personal_data_columns(spark):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{FOLDER}/documents.parquet").collect()}
    found = queries.document_personal_data(spark, FOLDER).collect()
    assert {r["doc_id"] for r in found} == texts.keys()
    for r in found:
        spans = pattern_spans(texts[r["doc_id"]])
        assert r["spans"].startswith(",".join(f"{k}:{a}:{b}" for k, a, b in spans))
        assert [r[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [
            sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]


def test_whitened_columns(spark):
    found = queries.whitened_embeddings(spark, FOLDER).collect()
    rows = spark.read.parquet(f"{FOLDER}/embeddings.parquet").where("embedding is not null").count()
    assert len(found) == 4 * rows and all(r["identity_error"] < 1e-4 for r in found)
