"""Hash trees over tables, against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from stowage.llm.merkle import folded, hash_tree, proof_digest, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes, arity):
    """The top over ``nodes`` and each node's siblings, level by level."""
    proofs = [[] for _ in nodes]
    level = [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for a in range(0, len(level), arity):
            run = level[a : a + arity]
            for k, (_, members) in enumerate(run):
                for i in members:
                    proofs[i].append(("".join(x for x, _ in run[:k]), "".join(x for x, _ in run[k + 1 :])))
            above.append((sha("".join(x for x, _ in run)), [i for _, m in run for i in m]))
        level = above
    return level[0][0], proofs


def expected(rows, arity):
    """``rows``: (group, key, digest), each once; gives row -> (subroot, root, proof)."""

    def first(v):
        return (v is not None, v)

    groups = sorted({g for g, _, _ in rows}, key=first)
    own = [sorted((r for r in rows if r[0] == g), key=lambda r: (first(r[1]), r[2])) for g in groups]
    tops = [climb([r[2] for r in part], arity) for part in own]
    root, above = climb([top for top, _ in tops], arity)
    return {r: (top, root, p + above[i]) for i, (top, proofs) in enumerate(tops) for r, p in zip(own[i], proofs, strict=True)}


@pytest.mark.parametrize("arity", [2, 3])
def test_tree_equals_plain_python(spark, arity):
    sizes = {None: 3, "a": 1, "b": 9, "é": 14, "z": 4}
    rows = [(g, k if k else None, sha(f"{g} {k}")) for g, n in sizes.items() for k in range(n)]
    rows.append(("b", 5, sha("another row with a known key")))
    df = spark.createDataFrame([(*r, "kept") for r in rows], "lang string, id long, leaf string, tree string").repartition(5)
    found = hash_tree(df, "lang", "id", "leaf", arity).withColumns(
        {"again": folded(F.col("leaf"), F.col("proof")), "short": proof_digest(F.col("proof"))}
    )
    assert found.columns[:7] == ["lang", "id", "leaf", "tree", "subroot", "root", "proof"]
    wanted = expected(rows, arity)
    got = found.collect()
    assert len(got) == len(rows) and {r["tree"] for r in got} == {"kept"}
    for r in got:
        subroot, root, proof = wanted[r["lang"], r["id"], r["leaf"]]
        assert (r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) == (subroot, root, proof)
        assert r["again"] == root and r["short"] == sha("".join(a + b for a, b in proof))


def test_a_changed_row_gives_another_root(spark):
    df = spark.range(20).withColumn("leaf", row_digest([F.col("id")]))
    changed = F.when(F.col("id") == 7, row_digest([F.col("id") + 1])).otherwise(F.col("leaf"))
    rows = hash_tree(df.withColumn("g", F.col("id") % 2), "g", "id", "leaf").where(folded(changed, F.col("proof")) != F.col("root"))
    assert [r["id"] for r in rows.collect()] == [7]


def test_empty_table_and_single_row(spark):
    schema = "g string, k long, leaf string"
    assert hash_tree(spark.createDataFrame([], schema), "g", "k", "leaf").count() == 0
    only = hash_tree(spark.createDataFrame([(None, None, None)], schema), "g", "k", "leaf").first()
    assert (only["subroot"], only["root"], only["proof"]) == ("", "", [])


def test_digest_tells_values_apart(spark):
    rows = [(1, "a", "b"), (1, "ab", ""), (1, "a", None), (1, None, "a"), (None, "é", "x" * 100_000)]
    df = spark.createDataFrame(rows, "i long, s string, t string")
    got = [r[0] for r in df.select(row_digest([F.col("i"), F.col("s"), F.col("t")])).collect()]

    def part(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    assert got == [sha("".join(map(part, r))) for r in rows]
