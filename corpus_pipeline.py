"""From raw documents to packed training tokens, one stage after the other.

Every stage takes and returns whole tables; its result is written as Parquet
and read again before the next one starts, so a lost executor costs no more
than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeworks.llm import decontaminate, language, mixing, simhash, token_store
from swipeworks.llm.queries import table, tokenizer_json
from swipeworks.session import scratch_path, store


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that read like one of the labelled languages; null texts and texts without letters go."""
    found = language.identify(docs, language.train_languages(docs))
    return found.where("accepted").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates.

    Rows that repeat a doc_id are one document and stay or go together; rows
    without one stay.
    """
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(
        docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of three or more words; a shorter one shows no leak."""
    found = decontaminate.flag_leaks(docs, table(spark, data_dir, "benchmark"))
    return found.where(~F.exists("leaks", lambda leak: leak["item_words"] >= 3)).select(docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its share of the words."""
    # Rows that repeat a doc_id and source can't be told apart and share their number of turns evenly.
    times = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source")).agg(
        F.floor(F.avg("times")).cast("int").alias("times")).where("times > 0")
    taken = docs.select(F.struct("*").alias("document"), "doc_id", "source").join(
        times, F.col("doc_id").eqNullSafe(F.col("taken_id")) & F.col("source").eqNullSafe(F.col("taken_source")))
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("times")))).select("document.*")


def packed_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode all documents in doc_id order and return their token ids as stored."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(docs, path, tokenizer_json(), end_id=1, words_apart=True)
    return token_store.read_tokens(spark, path)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", weighted_mix),
    ("token output", packed_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
