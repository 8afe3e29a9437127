"""Jobs over the document, page and benchmark tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.lake import read_table
from wattlake.llm import language, language_model
from wattlake.llm.decontaminate import contaminated
from wattlake.llm.near_copies import near_copy_groups
from wattlake.llm.packing import pack
from wattlake.llm.quality import judged_texts
from wattlake.llm.repeats import without_repeats
from wattlake.llm.shards import sharded
from wattlake.llm.token_matrices import token_matrices
from wattlake.llm.urls import judged

SHARDS = 8


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file in the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int) -> Column:
    """A fixed split of the documents by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies when all are packed into training sequences."""
    return pack(read_table(spark, sf_dir, "documents"), tokenizer_file())


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which crawled pages to use, judged by their address."""
    return judged(read_table(spark, sf_dir, "pages"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, stable when shards are appended."""
    rows = sharded(read_table(spark, sf_dir, "documents"), SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def training_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as rows of token ids, ready for training."""
    return token_matrices(read_table(spark, sf_dir, "documents"), tokenizer_file())


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item they cover."""
    return contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with nearly the same text, and the one to keep of each."""
    return near_copy_groups(read_table(spark, sf_dir, "documents"))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document; a tenth of them is held out from training."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", _remainder(10) == 0)
    model = language_model.fit(docs.where("not held_out"))
    return language_model.score(docs, model).select(
        "doc_id",
        (_remainder(10) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(int(model.train_tokens)).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left without it."""
    return without_repeats(read_table(spark, sf_dir, "documents")).drop("kept")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", _remainder(4) == 2)
    pieces = language.fit(docs.where("not held_out"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    guess = language.identify(F.col("text"), pieces)
    return docs.withColumn("guess", guess).select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents to keep: neither very short nor mostly repeated, and probably good by all quality rules."""
    judged = judged_texts(read_table(spark, sf_dir, "documents"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.col("failed").alias("base_failed"),
        F.expr("NOT failed AND good >= 0.5").alias("kept"),
        "good",
    )
