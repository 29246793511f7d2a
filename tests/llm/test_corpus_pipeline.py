"""Pipeline stages on small made-up documents whose ids are shared or missing."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def _text(mark: str, words: int = 40) -> str:
    return " ".join(f"{mark}{i}" for i in range(words))


def _kept(stage, spark, rows, sf_dir=""):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(stage(spark, docs, sf_dir).collect(), key=str)


def test_a_text_that_shares_its_id_with_a_copy_is_kept(spark):
    rows = [(5, _text("v")), (200, _text("v") + " end"), (200, _text("u")), (None, _text("v")), (None, _text("n")),
            (8, _text("r")), (8, _text("r")), (9, None), (10, "")]
    expected = [rows[i] for i in (0, 2, 4, 5, 7, 8)]
    assert _kept(corpus_pipeline.keep_one_of_each_group, spark, rows) == sorted(
        (spark.createDataFrame(expected, "doc_id long, text string").collect()), key=str)


def test_only_leaks_are_dropped_when_ids_are_shared_or_missing(spark, tmp_path):
    spark.createDataFrame([(1, _text("q"))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, "so " + _text("q")), (1, _text("clean")), (None, _text("q")), (None, _text("other"))]
    found = _kept(corpus_pipeline.drop_benchmark_leaks, spark, rows, str(tmp_path))
    assert {tuple(r) for r in found} == {rows[1], rows[3]}


def test_live_secrets_are_masked_and_prose_is_not(spark):
    # All credentials here are invented.
    prose = ["See https://example.com/Articles/How-to-build-2019-guide today.", "The secret: communication.", None, ""]
    live = 'api_key = "aB3dE5fG7hJ9kL" and again aB3dE5fG7hJ9kL'
    rows = [(i, text, "web", "en", "kept", "also") for i, text in enumerate([*prose, live])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, secrets string, key string")
    found = corpus_pipeline.mask_live_secrets(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in found] == [*prose, 'api_key = "[secret]" and again [secret]']
    assert {(r.secrets, r.key) for r in found} == {("kept", "also")}


def test_columns_of_the_documents_come_through_unchanged(spark, tmp_path):
    """Extra columns may have the names that the stages use themselves."""
    names = ["key", "row", "secrets", "mix_rate", "mix_source", "quality_score"]
    rows = [(i, _text(f"t{i}x"), "web", "en", *names) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", "lang", *names])
    docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")).write.parquet(str(tmp_path / "labels.parquet"))
    docs.select(F.lit(1).alias("item_id"), F.lit(_text("q")).alias("text")).write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns[:len(docs.columns)] == docs.columns, name
        assert {tuple(r[n] for n in names) for r in found.collect()} <= {tuple(names)}, name
