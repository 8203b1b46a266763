"""Exact deduplication against immutable snapshots of earlier documents.

A snapshot holds one row per distinct text and, for each bucket of digests, a
static binary fuse filter.  New documents are first grouped among themselves;
the filters then screen one digest per group.  Only digests that pass reach
the snapshot's exact rows, where the texts are compared byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.columns import set_aside
from stowage.llm.fuse_filter import build_filter, may_contain
from stowage.llm.storage import saved

# Digests per filter, so that one filter is built and probed in one task.
BUCKET_DIGESTS = 200_000


def normal_text(text: str = "text") -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def document_digests(docs: DataFrame) -> DataFrame:
    """One stored row per document: ``row``, ``doc_id`` and the text's SHA-256 ``digest``."""
    return saved(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.unhex(F.sha2(normal_text().cast("binary"), 256)).alias("digest"),
        ),
        "digests",
    )


def _grouped(digests: DataFrame) -> DataFrame:
    """One row per digest: the row that stays (smallest ``doc_id``, nulls last) and the copies."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    return (
        digests.groupBy("digest")
        .agg(first.alias("first"), F.count("*").alias("copies"))
        .select("digest", "first.doc_id", "first.row", "copies", F.xxhash64("digest").alias("key"))
    )


@dataclass(frozen=True)
class Snapshot:
    """Distinct texts of earlier documents: ``texts`` has a row each, ``filters`` one per bucket."""

    texts: DataFrame
    filters: DataFrame
    buckets: int

    def bucket(self) -> Column:
        return F.pmod(F.col("key"), F.lit(self.buckets))


def build_snapshot(digests: DataFrame, most_probed: int = 0) -> Snapshot:
    """Freeze the documents of ``digests``; ``most_probed`` digests may be screened at once."""
    texts = saved(_grouped(digests), "snapshot-texts")
    buckets = max(texts.count(), most_probed) // BUCKET_DIGESTS + 1

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(group["key"].to_numpy(np.int64)).view(np.uint64)
        return pd.DataFrame({"bucket": group["bucket"].iloc[:1], "filter": [build_filter(keys)]})

    keyed = texts.select("key", F.pmod("key", F.lit(buckets)).alias("bucket"))
    filters = keyed.groupBy("bucket").applyInPandas(build, "bucket long, filter binary")
    return Snapshot(texts, saved(filters, "snapshot-filters"), buckets)


def _screened(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The groups whose digest passes the filter of its bucket."""

    def probe(new: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        known = filters["filter"].iloc[0] if len(filters) else b""
        return new.loc[may_contain(known, new["key"].to_numpy(np.int64).view(np.uint64)), ["digest"]]

    keyed = groups.select("digest", "key", snapshot.bucket().alias("bucket"))
    return keyed.groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket")).applyInPandas(probe, "digest binary")


def _same_bytes(pairs: DataFrame, new_docs: DataFrame, old_docs: DataFrame) -> DataFrame:
    """The ``pairs (digest, new_id, old_id)`` whose normalised texts are equal."""

    def texts(docs: DataFrame, wanted: str, name: str) -> DataFrame:
        found = docs.join(pairs.select(F.col(wanted).alias("doc_id")), "doc_id", "left_semi")
        found = found.select(normal_text().alias(name)).withColumn("digest", F.unhex(F.sha2(F.col(name).cast("binary"), 256)))
        return found.dropDuplicates(["digest"])

    return (
        pairs.join(texts(new_docs, "new_id", "new_text"), "digest")
        .join(texts(old_docs, "old_id", "old_text"), "digest")
        .where("new_text = old_text")
        .select("digest", "old_id", "old_row", "old_copies")
    )


def dedup_against(snapshot: Snapshot, old_docs: DataFrame, new_docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Match the new documents' ``digests`` with the snapshot and with each other.

    Returns one row per distinct new text: ``digest``, ``keep_id`` and
    ``keep_row`` (the snapshot's document if it has the text, else the new one
    with the smallest ``doc_id``) and ``group_size``, copies in both included.
    """
    groups = saved(_grouped(digests), "new-groups")
    hits = _screened(groups, snapshot).join(
        snapshot.texts.select(
            "digest", F.col("doc_id").alias("old_id"), F.col("row").alias("old_row"), F.col("copies").alias("old_copies")
        ),
        "digest",
    )
    pairs = saved(hits.join(groups.select("digest", F.col("doc_id").alias("new_id")), "digest"), "digest-hits")
    equal = _same_bytes(pairs.where("new_id IS NOT NULL AND old_id IS NOT NULL"), new_docs, old_docs)
    unnamed = pairs.where("new_id IS NULL OR old_id IS NULL").select("digest", "old_id", "old_row", "old_copies")
    return groups.join(equal.unionByName(unnamed), "digest", "left").select(
        "digest",
        F.when(F.col("old_row").isNotNull(), F.col("old_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("old_row", "row").alias("keep_row"),
        (F.col("copies") + F.coalesce("old_copies", F.lit(0))).alias("group_size"),
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """Find equal texts in one table, its lower half of ids frozen as a snapshot.

    Texts are equal when identical after replacing each run of white space by
    one space; a null text is empty.  Returns one row per input row:
    ``doc_id``, ``keep_id`` (smallest ``doc_id`` of the equal texts),
    ``group_size``, ``kept`` and ``text_sha256``.  Of rows that repeat a
    ``doc_id`` and its text, one is kept.  Rows with a null ``doc_id`` are
    kept only where no named document has their text.
    """
    docs = docs.select("doc_id", "text")
    digests = document_digests(docs)
    middle = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    earlier = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    snapshot = build_snapshot(digests.where(earlier), most_probed=digests.count())
    new = dedup_against(snapshot, docs.where(earlier), docs.where(~earlier), digests.where(~earlier))
    new = saved(new, "new-results")
    old = snapshot.texts.join(new.select("digest", "group_size"), "digest", "left").select(
        "digest",
        F.col("doc_id").alias("keep_id"),
        F.col("row").alias("keep_row"),
        F.coalesce("group_size", "copies").alias("group_size"),
    )
    groups = old.unionByName(new.join(snapshot.texts, "digest", "left_anti"))
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The input rows that :func:`exact_copies` keeps, with all their columns."""
    kept = exact_copies(docs).where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_sha"))
    held, restored = set_aside(docs, "doc_id", "text")
    sha = held.withColumn("_sha", F.sha2(normal_text().cast("binary"), 256))
    same = sha["doc_id"].eqNullSafe(kept["_kept_id"]) & (sha["_sha"] == kept["_kept_sha"])
    return sha.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_sha"]).select(*restored)
