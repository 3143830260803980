"""The corpus pipeline on small documents made for the test."""

import numpy as np

import corpus_pipeline


def words(seed, n):
    return " ".join(np.random.default_rng(seed).choice("the house stands near a river and many people walk along it every day".split(), n))


def test_stages(spark, tmp_path):
    item = " ".join(f"question{i}" for i in range(30))
    rows = [(i, words(i, 80), "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(100, words(0, 80), "en", "s0", 1), (101, None, None, None, None), (102, "?!", None, "s1", 2),
             (103, words(7, 40) + " " + item + " " + words(8, 40), "en", "s1", 3)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns, name
        docs = result.cache()
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    language, groups, clean, mixed = kept
    assert language == {*range(60), 100, 103} and groups == {*range(60), 103} and clean == set(range(60))
    assert mixed <= clean and len(mixed) > 30
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in tokens.select("doc_id").collect()} == mixed
    none = spark.createDataFrame([], docs.schema)
    assert all(stage(spark, none, str(tmp_path)).count() == 0 for _, stage in corpus_pipeline.STAGES)
