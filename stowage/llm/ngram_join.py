"""Similarity self-join of documents on word n-grams, with adaptive prefixes.

Two documents link when their n-gram sets reach a Jaccard similarity.  All
n-grams have one global order, rarest first.  A document with ``n`` n-grams
that needs an overlap of at least ``t`` with any partner is indexed under its
first ``n - t + k`` n-grams; linked documents then share at least ``k`` of
them.  Each document picks its own ``k``: where the next n-grams are common,
a longer prefix costs little compared with the candidates that the stricter
match count rules out.

Work per step, none of it on the driver:

1. count n-grams in a fixed number of hash buckets (the estimate behind the
   order and the costs);
2. give each document its set's size and digest, and its prefix; only one
   document of each identical set goes on;
3. test each document against the most central member of its prefix n-grams'
   lists, so that a group of near copies costs rows in proportion to its size;
4. join the remaining pairs in short lists, between documents that the links of
   step 3 do not connect, and test those whose prefixes share enough;
5. give the documents of long lists new prefixes, by exact counts of their
   n-grams, and repeat steps 3 and 4 with these.  Buckets of a large corpus hold
   many n-grams each, so that their counts hardly tell a text's own n-grams from
   those of its near copies; exact counts put the own ones first, and copies
   that differ too much no longer meet;
6. connected components of all links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.components import connected_components
from stowage.llm.id_marks import id_bit, is_marked, marked, texts_of
from stowage.llm.storage import saved
from stowage.llm.words import find_words, mixed, ngrams, released, span_hashes, text_blocks

# The order of n-grams and the costs rest on counts in 2**BUCKET_BITS buckets.
BUCKET_BITS = 18
# A document asks for at most this many shared prefix n-grams.
MOST_MATCHES = 8
# Cost of testing a candidate, in list entries read.
TEST_COST = 8.0
# Lists with more documents of similar size are joined by exact counts.
SHORT_LIST = 8


def _grams(column: pa.Array, width: int):
    for start, end, data, bounds in text_blocks(column):
        starts, ends, rows = find_words(data, bounds)
        grams, at = ngrams(span_hashes(data, starts, ends, lower=True), rows, width)
        yield start, end, grams, at


def _bucket_counts(docs: DataFrame, width: int) -> np.ndarray:
    def count(batches):
        counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for _, _, grams, _ in _grams(batch.column(0), width):
                counts += np.bincount((grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(lambda b: released(count(b)), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def _prefix(grams: np.ndarray, counts: np.ndarray, common: float, percent: int) -> tuple[int, np.ndarray]:
    """The matches a document asks for, and its prefix in the global order."""
    n = len(grams)
    need = -(-percent * n // 100)
    found = counts[(grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
    most = min(MOST_MATCHES, need)
    size = n - need + most
    rank = (np.minimum(found, (1 << 24) - 1).astype(np.uint64) << np.uint64(40)) | (grams >> np.uint64(24))
    order = np.argsort(rank, kind="stable")[:size]
    read = np.cumsum(np.maximum(found[order] - common, 0.0))[n - need :]
    asked = np.arange(1, most + 1)
    k = int(np.argmin(read * (1 + TEST_COST / asked))) + 1
    return k, grams[order[: n - need + k]]


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    counts = _bucket_counts(docs, width)
    shared = docs.sparkSession.sparkContext.broadcast((counts, float(np.median(counts))))
    schema = "doc_id long, n_shingles long, set_a long, set_b long, matches int, prefix array<long>"

    def profile(batches):
        counts, common = shared.value
        for batch in batches:
            ids = batch.column(0)
            for start, end, grams, at in _grams(batch.column(1), width):
                cuts = np.searchsorted(at, np.arange(end - start + 1))
                sizes, a, b, asked, prefixes = [], [], [], [], []
                for i in range(end - start):
                    own = np.unique(grams[cuts[i] : cuts[i + 1]])
                    k, prefix = _prefix(own, counts, common, percent) if len(own) else (0, own)
                    sizes.append(len(own))
                    a.append(own.sum(dtype=np.uint64))
                    b.append(mixed(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                    asked.append(k)
                    prefixes.append(prefix)
                lengths = np.r_[0, np.cumsum([len(p) for p in prefixes])].astype(np.int32)
                flat = np.concatenate(prefixes).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(start, end - start).cast(pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.array(a, np.uint64).view(np.int64)),
                        pa.array(np.array(b, np.uint64).view(np.int64)),
                        pa.array(asked, pa.int32()),
                        pa.ListArray.from_arrays(pa.array(lengths), pa.array(flat)),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "matches", "prefix"],
                )

    return saved(docs.select("doc_id", "text").mapInArrow(lambda b: released(profile(b)), schema), "ngram-profiles")


def _sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The n-gram sets of the documents in ``ids (doc_id)``, and of a few others.

    The bit map keeps texts from being shuffled just to find some of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(marked(ids))

    def sets(batches):
        for batch in batches:
            batch = batch.filter(is_marked(shared.value, batch.column(1)))
            for start, end, grams, at in _grams(batch.column(2), width):
                cuts = np.searchsorted(at, np.arange(end - start + 1))
                own = [np.unique(grams[cuts[i] : cuts[i + 1]]) for i in range(end - start)]
                lengths = np.r_[0, np.cumsum([len(x) for x in own])].astype(np.int32)
                values = pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(own).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start).cast(pa.int64()), values], names=["doc_id", "grams"]
                )

    return docs.select("doc_id", id_bit().alias("bit"), "text").mapInArrow(lambda b: released(sets(b)), "doc_id long, grams array<long>")


def _linked(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs (u, v)`` whose whole n-gram sets reach the similarity."""
    pairs = saved(pairs.select("u", "v"), "ngram-pairs")
    ids = pairs.select(F.col("u").alias("doc_id")).unionByName(pairs.select(F.col("v").alias("doc_id"))).distinct()
    sets = saved(_sets(docs, ids, width), "ngram-sets")
    left = sets.select(F.col("doc_id").alias("u"), F.col("grams").alias("a"))
    right = sets.select(F.col("doc_id").alias("v"), F.col("grams").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    return (
        pairs.join(left, "u")
        .join(right, "v")
        .where(100 * both >= percent * (F.size("a") + F.size("b") - both))
        .select("u", "v")
    )


def _possible(n1: str, at1: str, n2: str, at2: str, percent: int) -> str:
    """SQL: sizes and places of a shared n-gram leave room for the similarity."""
    overlap = f"least({at1}, {at2}) + least({n1} - {at1}, {n2} - {at2})"
    return (
        f"100 * least({n1}, {n2}) >= {percent} * greatest({n1}, {n2})"
        f" AND {100 + percent} * ({overlap}) >= {percent} * ({n1} + {n2})"
    )


def _first_shared(n1: str, at1: str, n2: str, at2: str, percent: int) -> str:
    """SQL: a shared n-gram lies early enough to be the first that a linked pair shares.

    A linked pair always has one such n-gram.  Near copies that differ too
    much start with n-grams of their own, and so do not meet here, however
    many they are.
    """
    early = " AND ".join(f"{100 + percent} * ({n} - {at}) >= {percent} * ({n1} + {n2})" for n, at in ((n1, at1), (n2, at2)))
    return f"100 * least({n1}, {n2}) >= {percent} * greatest({n1}, {n2}) AND {early}"


def _enough(shared: str, n1: str, asked1: str, n2: str, asked2: str, percent: int) -> str:
    """SQL: with ``shared`` n-grams in both prefixes, the rest may reach the similarity.

    All common n-grams up to the end of the prefix that ends first are among
    the shared ones, so only what follows that prefix can add to them.
    """
    after = [f"(({percent} * {n} + 99) div 100 - {asked})" for n, asked in ((n1, asked1), (n2, asked2))]
    return f"{100 + percent} * ({shared} + greatest({after[0]}, {after[1]})) >= {percent} * ({n1} + {n2})"


def _plausible(pairs: DataFrame, unique: DataFrame, percent: int) -> DataFrame:
    """The ``pairs (u, v)`` whose prefixes share enough to be worth a look at their whole sets."""
    own = unique.select("doc_id", F.struct(F.col("n_shingles").alias("n"), "matches", "prefix").alias("own"))
    return (
        pairs.join(own.select(F.col("doc_id").alias("u"), F.col("own").alias("x")), "u")
        .join(own.select(F.col("doc_id").alias("v"), F.col("own").alias("y")), "v")
        .withColumn("shared", F.size(F.array_intersect("x.prefix", "y.prefix")))
        .where("shared >= least(x.matches, y.matches)")
        .where(_enough("shared", "x.n", "x.matches", "y.n", "y.matches", percent))
        .select("u", "v")
    )


def _lists(profiles: DataFrame) -> DataFrame:
    """The documents under each prefix n-gram that several have."""
    listed = profiles.select(
        F.col("doc_id").alias("id"), F.col("n_shingles").cast("int").alias("n"), "matches", F.posexplode("prefix").alias("at", "gram")
    )
    repeated = listed.groupBy("gram").agg(F.count("*").alias("entries")).where("entries > 1").select("gram")
    return saved(listed.join(repeated, "gram"), "ngram-lists")


def _central_links(docs: DataFrame, lists: DataFrame, profiles: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents and the most central member of their lists."""
    # The most central member of a list has the fewest rarer n-grams of its own.
    centre = lists.groupBy("gram").agg(F.min(F.struct("at", "id", "n", "matches")).alias("c"))
    centre = centre.select("gram", F.col("c.id").alias("v"), *[F.col(f"c.{c}").alias(f"c_{c}") for c in ("at", "n", "matches")])
    # Each document is tested against the one centre that it shares most lists with.
    best = (
        lists.join(centre, "gram")
        .where(F.col("id") != F.col("v"))
        .where(_possible("n", "at", "c_n", "c_at", percent))
        .groupBy(F.col("id").alias("u"), "v")
        .agg(F.count("*").alias("shared"))
        .groupBy("u")
        .agg(F.max_by("v", F.struct("shared", "v")).alias("v"))
    )
    return saved(_linked(docs, _plausible(best, profiles, percent), width, percent), "ngram-central-links")


def _open_lists(lists: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """The parts of lists, by size of set, whose members ``links`` do not all connect.

    Sizes fall into classes so wide that linked documents are in one class or in
    neighbouring ones.  Part ``c`` of a list holds class ``c``, and those of the
    class below that may link with a larger set; ``members`` counts them.
    """
    size_class = f"CAST(floor(ln({{}}) / ln({100.1 / percent})) AS INT)"
    largest = f"greatest({100 + percent} * (n - at) / {percent} - n, 1)"
    groups = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("group"))
    parts = (
        lists.where(f"100 * (n - at) >= {percent} * n")
        .join(groups, "id", "left")
        .withColumn("group", F.coalesce("group", "id"))
        .withColumn("class", F.expr(size_class.format("n")))
        .withColumn("part", F.explode(F.expr(f"IF({size_class.format(largest)} > class, array(class, class + 1), array(class))")))
    )
    still_open = (
        parts.groupBy("gram", "part")
        .agg(F.count("*").alias("members"), F.min("group").alias("low"), F.max("group").alias("high"), F.max("class").alias("top"))
        .where("low < high AND top = part")
        .select("gram", "part", "members")
    )
    return saved(parts.join(still_open, ["gram", "part"]), "ngram-open-lists")


def _meeting(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(u, v)`` of unconnected documents in the same part of a list, which may link."""
    x, y = (
        lists.select("gram", "part", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "n", "at", "group", "class")]) for side in "xy"
    )
    return (
        x.join(y, ["gram", "part"])
        .where("x_id < y_id AND x_group <> y_group AND part = greatest(x_class, y_class)")
        .where(_first_shared("x_n", "x_at", "y_n", "y_at", percent))
        .select(F.col("x_id").alias("u"), F.col("y_id").alias("v"))
        .distinct()
    )


def _exact_profiles(docs: DataFrame, ids: DataFrame, width: int, percent: int) -> DataFrame:
    """Prefixes of the documents in ``ids (doc_id)``, ordered by how many of them have an n-gram."""
    sets = saved(_sets(docs, ids, width).join(ids, "doc_id", "left_semi"), "ngram-sets")
    # Rows that repeat a doc_id keep their own sets.
    own = ["doc_id", "set", "n_shingles"]
    entries = sets.select("doc_id", F.xxhash64("grams").alias("set"), F.size("grams").alias("n_shingles"), F.explode("grams").alias("gram"))
    counts = entries.groupBy("gram").agg(F.count("*").alias("n"))
    need = f"CAST(({percent} * n_shingles + 99) div 100 AS INT)"
    ordered = entries.join(counts, "gram").groupBy(*own).agg(F.sort_array(F.collect_set(F.struct("n", "gram"))).alias("ordered"))
    return saved(
        ordered.withColumn("matches", F.expr(f"least({MOST_MATCHES}, {need})")).select(
            "doc_id", "n_shingles", "matches", F.expr(f"slice(ordered.gram, 1, n_shingles - {need} + matches)").alias("prefix")
        ),
        "ngram-exact-profiles",
    )


def ngram_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by n-gram similarity.

    Words are lower-cased (A-Z only).  A document's set holds its distinct
    ``width``-word n-grams, or its whole word sequence when it is shorter.
    Documents link when 100 * intersection >= ``percent`` * union.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles`` (set size) and
    ``component_id``, the smallest ``doc_id`` reachable by links.  A null text
    counts as empty; a text without words links with nothing and is its own
    component.  A row with a null ``doc_id`` takes the component of documents
    with the same set, if any, and null otherwise.  Rows that repeat a
    ``doc_id`` are each compared by their own text.
    """
    profiles = _profiles(docs, width, percent)
    same_set = ["set_a", "set_b", "n_shingles"]
    filled = profiles.where("n_shingles > 0")
    unique = saved(
        filled.where("doc_id IS NOT NULL")
        .groupBy(*same_set)
        .agg(F.min(F.struct("doc_id", "matches", "prefix")).alias("first"))
        .select(*same_set, "first.*"),
        "ngram-unique",
    )
    lists = _lists(unique)
    central = _central_links(docs, lists, unique, width, percent)
    # Documents that these links connect need no test against each other.
    open_lists = _open_lists(lists, central, percent)
    pairs = _plausible(_meeting(open_lists.where(f"members <= {SHORT_LIST}"), percent), unique, percent)

    crowded = saved(open_lists.where(f"members > {SHORT_LIST}").select(F.col("id").alias("doc_id")).distinct(), "ngram-crowded")
    texts = saved(texts_of(docs, crowded), "ngram-crowded-texts")
    exact = _exact_profiles(texts, crowded, width, percent)
    lists = _lists(exact)
    central = central.unionByName(_central_links(texts, lists, exact, width, percent))
    pairs = pairs.unionByName(_plausible(_meeting(_open_lists(lists, central, percent), percent), exact, percent))
    links = central.unionByName(_linked(docs, pairs, width, percent))
    found = connected_components(links)
    sets = (
        unique.select(*same_set, F.col("doc_id").alias("node"))
        .join(found, "node", "left")
        .select(*same_set, F.coalesce("component", "node").alias("component_id"))
    )
    return (
        profiles.select("doc_id", *same_set)
        .join(sets, same_set, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
