"""Hash trees over the rows of a dataset.

Each group of rows forms a tree: the leaves are row digests in key order, and
every run of ``arity`` consecutive nodes is hashed into one node of the next
level.  The groups' tops form one more tree, whose top is the root.  A row's
proof holds its siblings on the way up, so anyone with the row and the proof
can recompute the root.

A level is a table of nodes.  Each node computes the places of its siblings
and finds them by joins of the level with itself; the first node of each run
emits the parent.  Proofs are then put together from the top down, again by
joins, so no task ever holds a tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.storage import saved
from stowage.operators.joins import join_small

PROOF_TYPE = "array<struct<before:string,after:string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 (lower-case hex) of a row's values.

    Every value enters as its length in bytes, a colon and its text, and a
    null as a dash, so different rows never give the same input.
    """
    parts = []
    for c in columns:
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings in ``proof`` give."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s.before, node, s.after), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in ``proof``, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s.before, s.after)), ""), 256)


def _placed(rows: DataFrame) -> tuple[DataFrame, int]:
    """Give each of ``rows (family, key, digest, ...)`` its tree, place in it and the tree's size.

    Rows are range-partitioned and sorted, so a row's place is its distance
    from the first row of its group in the same partition, plus the group's
    rows in earlier partitions.  Trees are numbered in the order of groups.
    Also returns the size of the largest tree.
    """
    order = [F.col(c).asc_nulls_first() for c in ("family", "key", "digest")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = saved(ordered.withColumn("at", F.monotonically_increasing_id()), "hash-tree-rows")
    part = F.shiftright("at", 33)
    runs = ordered.groupBy("family", part.alias("run_part")).agg(F.min("at").alias("first"), F.count("*").alias("own"))
    runs = saved(runs, "hash-tree-runs")
    own = runs.alias("own_run")
    earlier = (
        own.join(runs.select(F.col("family").alias("f"), F.col("run_part").alias("p"), F.col("first").alias("s"), F.col("own").alias("o")),
                 F.col("family").eqNullSafe(F.col("f")))
        .groupBy("family", "run_part", "first")
        .agg(
            F.min("s").alias("tree"),
            F.sum("o").alias("n"),
            F.sum(F.when(F.col("p") < F.col("run_part"), F.col("o")).otherwise(0)).alias("before_run"),
        )
        .withColumnRenamed("family", "run_family")
    )
    earlier = saved(earlier, "hash-tree-places")
    same = (part == F.col("run_part")) & F.col("family").eqNullSafe(F.col("run_family"))
    placed = join_small(ordered, earlier, same).withColumn("i", F.col("at") - F.col("first") + F.col("before_run"))
    most = earlier.agg(F.max("n")).first()[0] or 0
    return placed.drop("at", "first", "before_run", "run_part", "run_family", "family", "key"), most


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add what stands ``before`` and ``after`` each node in its run."""
    slot = F.col("i") % arity
    before, after = [], []
    for step in range(1, arity):
        other = nodes.select(F.col("tree").alias("other_tree"), F.col("i").alias("other_i"), F.col("digest").alias(f"other_{step}"))
        wrapped = slot + step >= arity
        sibling = F.col("i") + step - F.when(wrapped, arity).otherwise(0)
        nodes = nodes.join(other, (F.col("tree") == F.col("other_tree")) & (sibling == F.col("other_i")), "left")
        nodes = nodes.drop("other_tree", "other_i")
        before.append(F.when(wrapped, F.col(f"other_{step}")))
        after.append(F.when(~wrapped, F.col(f"other_{step}")))
    sides = {"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)}
    return nodes.withColumns(sides).drop(*[f"other_{step}" for step in range(1, arity)])


def _tree_levels(nodes: DataFrame, most: int, arity: int) -> list[DataFrame]:
    """All levels of the trees whose leaves are ``nodes``, each with its siblings."""
    levels = []
    while True:
        levels.append(saved(_with_siblings(nodes, arity), "hash-tree-level"))
        if most <= 1:
            return levels
        nodes = levels[-1].where((F.col("n") > 1) & (F.col("i") % arity == 0)).select(
            "tree",
            F.floor(F.col("i") / arity).alias("i"),
            F.ceil(F.col("n") / arity).alias("n"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
        )
        most = -(-most // arity)


def _tops(levels: list[DataFrame]) -> DataFrame:
    tops = levels[0].where("n = 1").select("tree", "digest")
    for level in levels[1:]:
        tops = tops.unionByName(level.where("n = 1").select("tree", "digest"))
    return tops


def _with_proofs(levels: list[DataFrame], arity: int) -> DataFrame:
    """The lowest level with each node's siblings up to its tree's top, as ``proof``."""
    nothing = F.array().cast(PROOF_TYPE)
    found = levels[-1].withColumn("proof", nothing)
    for level in reversed(levels[:-1]):
        above = found.select(F.col("tree").alias("above_tree"), F.col("i").alias("above_i"), F.col("proof").alias("above"))
        parent = (F.col("tree") == F.col("above_tree")) & (F.floor(F.col("i") / arity) == F.col("above_i")) & (F.col("n") > 1)
        own = F.when(F.col("n") > 1, F.array(F.struct("before", "after"))).otherwise(nothing)
        found = level.join(above, parent, "left").withColumn("proof", F.concat(own, F.coalesce("above", nothing)))
        found = found.drop("above_tree", "above_i", "above")
    return found


def hash_tree(rows: DataFrame, group: str, key: str, digest: str, arity: int = 2) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row.

    ``digest`` names the column with the row's digest (see :func:`row_digest`).
    Leaves of one ``group`` are ordered by ``key``, nulls first, and rows that
    repeat a key by their digest; groups are ordered likewise.  A group with
    one row has that row's digest as its subroot.  A null digest counts as an
    empty text.  All columns of ``rows`` stay, except that the three added
    ones replace columns of the same name.  An empty table gives an empty one.
    """
    if arity < 2:
        raise ValueError("a hash tree needs at least two nodes a run")
    leaves = rows.drop("subroot", "root", "proof").select(
        F.col(group).alias("family"), F.col(key).alias("key"), F.coalesce(F.col(digest), F.lit("")).alias("digest"), F.struct("*").alias("row")
    )
    levels = _tree_levels(*_placed(leaves), arity)
    tops = _tops(levels).select(F.lit(0).alias("family"), F.col("tree").alias("key"), "digest", F.col("tree").alias("group_tree"))
    top_levels = _tree_levels(*_placed(tops), arity)
    root = _tops(top_levels).select(F.col("tree").alias("root_tree"), F.col("digest").alias("root"))
    groups = _with_proofs(top_levels, arity).select(
        "group_tree", F.col("digest").alias("subroot"), F.col("proof").alias("group_proof"), F.col("tree").alias("of_root")
    )
    groups = saved(groups.join(F.broadcast(root), F.col("of_root") == F.col("root_tree")).drop("of_root", "root_tree"), "hash-tree-groups")
    found = join_small(_with_proofs(levels, arity), groups, F.col("tree") == F.col("group_tree"))
    return found.select("row.*", "subroot", "root", F.concat("proof", "group_proof").alias("proof"))
