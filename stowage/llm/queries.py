"""The operators applied to whole tables, one function per result.

Every function takes the session and the folder that holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.bpe import decode, encode, ids_digest, read_ranks
from stowage.llm.class_lm import fit_class_model, score_texts
from stowage.llm.exact_dedup import exact_copies
from stowage.llm.line_quality import clean_lines
from stowage.llm.mixing import mix_sources, words_taken
from stowage.llm.ngram_join import ngram_components
from stowage.llm.prefix_tokens import prefix_counts, read_description
from stowage.llm.secret_filter import scan_secrets
from stowage.llm.toxicity import fit_toxicity, labelled_texts, score_toxicity
from stowage.llm.window_dedup import remove_repeated_windows


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by sharing 90 % of their three-word shingles."""
    return ngram_components(_documents(spark, data_dir), width=3, percent=90)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and the verdict of line-first cleaning for every document."""
    return clean_lines(_documents(spark, data_dir).select("doc_id", "text")).drop("text")


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_copies(_documents(spark, data_dir))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without three-line passages that earlier documents have."""
    return remove_repeated_windows(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of sources takes of every document."""
    return words_taken(mix_sources(_documents(spark, data_dir)))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every text's ids and of the text decoded from them.

    The rank file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    tokens = read_ranks(spark, f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    coded = decode(encode(_documents(spark, data_dir).select("doc_id", "text"), tokens).drop("text"), tokens)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest().alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str, most: int = 512) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``most`` tokens.

    The tokenizer's file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    description = read_description(spark, f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    docs = _documents(spark, data_dir)
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), prefix_counts(F.col("text"), description).alias("counts"))
    tokens = F.col("counts.n_tokens")
    return counted.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > most).alias("over_limit"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = _documents(spark, data_dir).select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(fit_class_model(docs.where("NOT held_out")), docs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = _documents(spark, data_dir).select("doc_id", held_out.alias("held_out"), "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    return score_toxicity(fit_toxicity(labelled_texts(docs.where("NOT held_out"), labels)), docs)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string in the documents that may be a secret, and how likely it is one."""
    return scan_secrets(_documents(spark, data_dir))
