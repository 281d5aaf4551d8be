"""The chain from raw documents to packed sequences, on documents made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.llm.common import stored


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    rng = np.random.default_rng(8)
    vocabulary = ["".join(rng.choice(list("abcdefghijklmnop"), 6)) for _ in range(3000)]
    text = lambda n=120: " ".join(" ".join(rng.choice(vocabulary, 8)) + "." for _ in range(n // 8))
    item, passage = text(40), text(80)
    clean = {k: text() for k in range(40)}
    texts = clean | {50: clean[3], 51: text(40) + " " + item + " " + text(40), 53: None, 54: clean[5] + " " + passage, 55: text() + "\n" + passage}
    junk = {k: text().upper().replace(".", "!! ") for k in range(100, 160)}  # enough of it to learn from
    texts |= junk
    rows = [(k, t, "en", "web", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    labels = [(k, 1, 0) for k in range(30)] + [(k, 0, 0) for k in range(100, 130)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, scratch_dir), "test-stage")
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert kept["quality"] == set(texts) - set(junk)
    assert kept["lines"] == kept["quality"]
    # 50 lost its whole text to line dedup, and of the empty texts one stays.
    assert kept["near_duplicates"] == kept["lines"] - {53}
    assert kept["decontamination"] == kept["near_duplicates"] - {51}
    assert kept["packing"] == kept["decontamination"]
    assert {r["doc_id"] for r in pipeline.run(spark, scratch_dir).collect()} == kept["packing"]
