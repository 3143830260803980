"""The operators of this package applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeworks.llm import (
    decontaminate,
    html_text,
    infill,
    language,
    mixing,
    nearest,
    pseudo_likelihood,
    repeats,
    simhash,
    surrogates,
    token_store,
    toxicity,
    whitening,
)
from swipeworks.session import scratch_path

# Surrogates are reproducible for whoever knows the key; set a secret one for real data.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "change me")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer's file as text; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids, read them back and give each document's place and checksum."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(table(spark, data_dir, "documents"), path, tokenizer_json(), end_id=1, words_apart=True)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or with some edits."""
    return decontaminate.leaked_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows, by inner product of scaled vectors, for every twentieth embedding."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table(spark, data_dir, "embeddings").where(finite).select("vec_id", scaled.alias("embedding"))
    return nearest.top_k(rows.where("vec_id % 20 = 0"), rows, 20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from four fifths of the documents."""
    docs = table(spark, data_dir, "documents")
    found = language.identify(docs.select("doc_id", "text"), language.train_languages(docs))
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mix = mixing.mix_sources(table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def surrogate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return surrogates.replace_entities(table(spark, data_dir, "documents").select("doc_id", "text"), SURROGATE_KEY)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, data_dir, "pages"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a word model trained on all documents."""
    return pseudo_likelihood.score_texts(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occur anywhere else."""
    found = repeats.remove_repeats(table(spark, data_dir, "documents"), keep_first=False)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda a, x: a + x["last"] - x["first"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their four strongest components, uncorrelated and with variance one."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, half of them rearranged to fill in a middle part, with checksums of the way there and back."""
    found = infill.fill_in_middle(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infill.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, table(spark, data_dir, "labels")))
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
