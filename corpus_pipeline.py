"""The corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stowage.llm.bpe import encode, read_ranks
from stowage.llm.columns import set_aside
from stowage.llm.exact_dedup import drop_copies
from stowage.llm.mixing import mixed_documents
from stowage.llm.ngram_join import ngram_components
from stowage.llm.storage import saved
from stowage.llm.toxicity import fit_toxicity, labelled_texts, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the labelled ones do not make look toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(labelled_texts(docs, labels))
    held, restored = set_aside(docs)
    texts = held.withColumn("text", restored[docs.columns.index("text")])
    return score_toxicity(model, texts).where("predicted = 0").select(*restored)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles."""
    later = ngram_components(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights, repeating small ones up to twice."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text with the rank file in the folder that ``TOKENIZER_DIR`` names."""
    tokens = read_ranks(spark, f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    return encode(docs.select("doc_id", "source", "text"), tokens).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
