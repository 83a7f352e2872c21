"""The corpus pipeline end to end on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_in_order(spark, tmp_path):
    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))
    item, copy = prose(40), prose(200)
    rows = [(i, prose(100), "en", f"s{i % 4}", 0) for i in range(40)] + [(40 + i, copy, "en", "s0", 0) for i in range(5)]
    rows += [(50, prose(80) + " " + item, "en", "s1", 0), (51, "too short", "en", "s1", 0), (52, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        kept.append({r["doc_id"] for r in out.select("doc_id").collect()})
        docs = out
    assert kept == [{*range(45), 50}, {*range(41), 50}, {*range(41)}]
    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in final} <= {*range(41)} and min(r["start"] for r in final) == 0
