"""Merkle proofs against a tree that is built whole, and copies that were changed."""

import hashlib

import pytest
from pyspark.sql import functions as F

from reachcast.llm import merkle


def sha(*digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def whole_tree(digests):
    """The root and, for each leaf, its siblings up to the root."""
    level, under, proofs = list(digests), [[k] for k in range(len(digests))], [[] for _ in digests]
    while len(level) > 1:
        runs = [range(k, min(k + 8, len(level))) for k in range(0, len(level), 8)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    proofs[leaf] += [level[j] for j in run if j != k]
        level, under = [sha(*[level[k] for k in run]) for run in runs], [[leaf for k in run for leaf in under[k]] for run in runs]
    return level[0], proofs


def by_hand(rows):
    """{(group, key, leaf): (subroot, root, proof)} for rows of (group, key, leaf)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    trees = {name: whole_tree([r[2] for r in found]) for name, found in groups.items()}
    root, above = whole_tree([subroot for subroot, _ in trees.values()])
    return {row: (trees[name][0], root, "".join(trees[name][1][k] + above[place]))
            for place, (name, found) in enumerate(groups.items()) for k, row in enumerate(found)}


def test_fewest_missing_nodes():
    """Leaves and missing nodes give the root, and none of the missing ones can be derived."""
    for low, high, size in [(0, 0, 1), (0, 7, 8), (3, 20, 70), (64, 69, 70), (8, 15, 600), (511, 513, 600)]:
        digests = [sha(str(k)) for k in range(size)]
        nodes = {(0, k): digests[k] for k in range(size)}
        merkle._derive(nodes, 0, size - 1, size, 99)
        missing = merkle.missing_nodes(low, high, size)
        known = {node: nodes[node] for node in missing} | {(0, k): digests[k] for k in range(low, high + 1)}
        assert not [node for node in missing if node[1] <= high // 8 ** node[0] and node[1] >= low // 8 ** node[0]]
        merkle._derive(known, low, high, size, 99)
        assert known[max(known)] == nodes[max(nodes)] == whole_tree(digests)[0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1300, None: 9, "b": 1, "é": 8}, {f"g{k}": 1 + k for k in range(11)}])
def test_proofs(spark, sizes):
    rows = [(name, k if k else None, sha(f"{name}{k}"), k % 3 == 0, "kept") for name, n in sizes.items() for k in range(n)]
    df = spark.createDataFrame(rows, "lang string, doc_id long, leaf string, changed boolean, tree string").repartition(5)
    copies = df.withColumn("copy", F.when(F.col("changed"), F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    found = merkle.prove(copies, "lang", "doc_id", "leaf", "copy").collect()
    assert {(r["lang"], r["doc_id"], r["leaf"]): (r["subroot"], r["root"], r["proof"]) for r in found} == by_hand([r[:3] for r in rows])
    assert len(found) == len(rows) and all((r["folded_root"] == r["root"]) != r["changed"] and r["tree"] == "kept" for r in found)


def test_odd_rows(documents, nothing):
    """Nulls in any column, repeated rows, and columns with names used inside."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    rows = documents.selectExpr("*", "1 as at", "2 as block", "3 as top", "4 as size", "5 as proof").withColumn("leaf", merkle.digest_of(*fields))
    found = merkle.prove(rows, "lang", "doc_id", "leaf").collect()
    for r in found:
        text = "".join("-" if r[c] is None else f"{len(str(r[c]).encode())}:{r[c]}" for c in ("doc_id", "source", "lang", "n_chars", "text"))
        assert r["leaf"] == sha(text) and r["folded_root"] == r["root"] and (r["at"], r["block"], r["top"], r["size"]) == (1, 2, 3, 4)
    assert len(found) == documents.count()
    assert {r["proof"] for r in found} == {x[2] for x in by_hand([(r["lang"], r["doc_id"], r["leaf"]) for r in found]).values()}
    assert merkle.prove(nothing.withColumn("leaf", F.lit("")), "lang", "doc_id", "leaf").count() == 0
