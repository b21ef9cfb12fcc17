"""The corpus pipeline, stage by stage, on made-up documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import SCHEMA, documents, prose

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_works_on_what_the_last_one_kept(spark, tmp_path):
    passage = prose(900, 12, 4)
    texts = [prose(k, 30, 3) for k in range(60)]
    texts[0] = prose(0, 90)
    texts[1] = texts[0].replace(texts[0].split()[40], "other", 1)  # a near copy
    texts[2] += "\n" + passage
    texts[3] = passage + "\n" + texts[3]
    texts[4:7] = ["too short", "again and " * 50, None]
    docs = spark.createDataFrame(documents(texts), SCHEMA).withColumns({"removed_chunks": F.lit("kept"), "a.b": F.lit(1)})
    kept, columns = docs, docs.columns
    found = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "").cache()
        found[name] = {r["doc_id"]: r for r in kept.collect()}
        assert kept.columns == columns and kept.dtypes == docs.dtypes
    everything = set(range(60))
    assert set(found["quality rules"]) == everything - {4, 5, 6}
    assert found["line dedup"][3]["text"] == texts[3].removeprefix(passage + "\n") and found["line dedup"][2]["text"] == texts[2]
    assert all(r["n_chars"] == len(r["text"]) and r["removed_chunks"] == "kept" for r in found["line dedup"].values())
    assert set(found["n-gram join"]) == everything - {4, 5, 6, 1}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed == set(found["mixing"]) <= set(found["n-gram join"])
