"""Turn crawled documents into packed training sequences, one stored stage after the other.

Each stage takes the documents its predecessor kept and returns a DataFrame that is written as
Parquet before the next stage reads it.  All but the last return the columns they were given.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.lake import materialize, read_table
from wattlake.llm import language
from wattlake.llm.decontaminate import contaminated
from wattlake.llm.near_copies import near_copy_groups
from wattlake.llm.packing import pack
from wattlake.llm.queries import tokenizer_file
from wattlake.llm.repeats import with_texts_cut

LEAST_SCORE = 0.5
"""From this share on, a document's likeliest language outweighs all others together."""
DOCUMENTS_AT_ONCE = 1_000
"""Spark sends 10,000 rows at a time to a Python process.  Of whole documents that is much memory, held more than once on both sides."""
BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Let a stage send at most DOCUMENTS_AT_ONCE documents at a time to a Python process.

    Its result is computed after it returns, so the setting stays on the session; `run` restores it at the end.
    """

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_KEY)) <= DOCUMENTS_AT_ONCE:
            spark.conf.set(BATCH_KEY, str(DOCUMENTS_AT_ONCE))
        return stage(spark, docs, sf_dir)

    return limited


@in_small_batches
def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in which no language outweighs the others.

    If no document is labelled, there are no languages to tell apart and every text with a letter stays.
    """
    pieces = language.fit(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    if not pieces.languages:
        return docs.where(language.has_letter(F.col("text")))
    return docs.where(language.identify(F.col("text"), pieces)["score"] >= LEAST_SCORE)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return docs.join(near_copy_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


@in_small_batches
def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut text that an earlier document already has; a character that a cut splits goes as a whole."""
    kept = with_texts_cut(docs).where("text <> ''")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = contaminated(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in training sequences."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("language ID", identify_languages),
    ("near copies", drop_near_copies),
    ("repeated text", drop_repeated_text),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder."""
    docs, batch_rows = read_table(spark, sf_dir, "documents"), spark.conf.get(BATCH_KEY)
    try:
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    finally:
        spark.conf.set(BATCH_KEY, batch_rows)
    return docs
