"""Held-out accuracy of the classifiers, and odd rows."""

from __future__ import annotations

from revrisk.llm.language_id import identify, language_id_job
from revrisk.llm.text import read_documents
from revrisk.llm.toxicity import score_toxicity, toxicity_job


def test_languages_of_unseen_documents(spark, data_root, odd_documents, no_documents):
    folder = f"{data_root}/sf0.01"
    docs = read_documents(spark, folder)
    found = language_id_job(spark, folder).where("held_out").join(docs, "doc_id").select("lang", "lang_pred").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) > 0.95 * len(found)
    rows = {r["doc_id"]: r for r in identify(odd_documents, docs).collect()}
    assert all((rows[i]["lang_pred"], rows[i]["score"]) == ("und", 0.0) for i in (0, 1, 2))
    assert {r["lang_pred"] for r in identify(odd_documents, no_documents).collect()} == {"und"}
    assert identify(no_documents, docs).count() == 0


def test_toxicity_of_unseen_documents(spark, data_root, odd_documents, no_documents):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = toxicity_job(spark, folder).where("held_out").join(labels, "doc_id").select("toxic", "score", "predicted").collect()
    assert sum(r["toxic"] == r["predicted"] for r in found) > 0.93 * len(found)
    unlabelled = score_toxicity(odd_documents, labels.limit(0))
    assert {r["score"] for r in unlabelled.collect()} == {0.0}
    assert score_toxicity(no_documents, labels).count() == 0
