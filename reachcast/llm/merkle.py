"""A Merkle manifest of a dataset, and proofs for all of its rows at once.

Rows are the leaves of one tree per group, in order of their key; every eight
neighbouring nodes are hashed into the one above. The groups' roots are the leaves
of a last tree, whose root stands for the whole dataset. A row's proof lists the
other nodes of each run on its way up: with them, its digest gives the root again,
unless the row has changed.

Proofs for many rows share most of their nodes. Neighbouring leaves therefore form
partitions. Each works out the fewest nodes that it lacks (an "octopus" multiproof),
fetches them once, derives the shared nodes above its leaves, and writes out the
proof of every leaf by itself.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachcast.llm.positions import with_places
from reachcast.llm.text import free_name
from reachcast.session import checkpoint_root

ARITY = 8
# Levels that one task derives at a time; a partition has ARITY ** TASK_LEVELS leaves.
TASK_LEVELS = 3
TASK_LEAVES = ARITY ** TASK_LEVELS
# The tree over the groups' roots. Names of the groups' own trees are empty or begin with "=".
TOP = "/"
_NODES = "tree string, level int, at bigint, digest string, size bigint"


def digest_of(*fields: Column) -> Column:
    """The SHA-256 of a row's fields: each is its length in bytes, a colon and its text, or `-` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _hash(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def missing_nodes(low: int, high: int, size: int) -> list[tuple[int, int]]:
    """(level, place) of the fewest nodes that give the root of `size` leaves together with leaves `low` to `high`."""
    found, level = [], 0
    while size > 1:
        first, end = low // ARITY * ARITY, min(high // ARITY * ARITY + ARITY, size)
        found += [(level, k) for k in (*range(first, low), *range(high + 1, end))]
        low, high, size, level = low // ARITY, high // ARITY, -(-size // ARITY), level + 1
    return found


def _runs(at: int, size: int) -> list[tuple[int, int, int]]:
    """(level, first place, end) of the run of siblings on each level between a leaf and the root."""
    runs = []
    while size > 1:
        first = at // ARITY * ARITY
        runs.append((len(runs), first, min(first + ARITY, size)))
        at, size = at // ARITY, -(-size // ARITY)
    return runs


def folded(leaf: str, siblings: list[str], at: int, size: int) -> str:
    """The root that a leaf digest and the siblings on its way up give."""
    used = 0
    for level, first, end in _runs(at, size):
        own = at // ARITY ** level - first
        others = siblings[used:used + end - first - 1]
        leaf, used = _hash([*others[:own], leaf, *others[own:]]), used + len(others)
    return leaf


def _derive(nodes: dict[tuple[int, int], str], low: int, high: int, size: int, levels: int) -> None:
    """Add the nodes above places `low` to `high`, as far as `levels` up or to the root."""
    level = 0
    while size > 1 and level < levels:
        for parent in range(low // ARITY, high // ARITY + 1):
            run = range(parent * ARITY, min(parent * ARITY + ARITY, size))
            nodes[level + 1, parent] = _hash([nodes[level, k] for k in run])
        low, high, size, level = low // ARITY, high // ARITY, -(-size // ARITY), level + 1


def _raise(table: pa.Table) -> pa.Table:
    """The nodes up to `TASK_LEVELS` above some neighbouring nodes of one tree."""
    tree, level, size = (table[c][0].as_py() for c in ("tree", "level", "size"))
    nodes = {(0, at): digest for at, digest in zip(table["at"].to_pylist(), table["digest"].to_pylist())}
    places = [at for _, at in nodes]
    _derive(nodes, min(places), max(places), size, TASK_LEVELS)
    made = [(up, at) for up, at in nodes if up]
    return pa.table({
        "tree": pa.array([tree] * len(made), pa.string()), "level": pa.array([level + up for up, _ in made], pa.int32()),
        "at": pa.array([at for _, at in made], pa.int64()), "digest": pa.array([nodes[key] for key in made], pa.string()),
        "size": pa.array([-(-size // ARITY ** up) for up, _ in made], pa.int64())})


def _nodes_above(leaves: DataFrame, folder: str, least_level: int) -> DataFrame:
    """The nodes above `leaves` from `least_level` on, and every tree's root; `leaves` has the columns of a node."""
    spark, level = leaves.sparkSession, 0
    largest = leaves.agg(F.max("size").alias("size")).first()["size"] or 0
    found = leaves.filter("size = 1")
    while largest > 1:
        block = F.expr(f"at div {TASK_LEAVES}").alias("block")
        (leaves.filter("size > 1").groupBy("tree", block).applyInArrow(_raise, _NODES)
         .filter(f"size = 1 or level >= {least_level}").write.parquet(f"{folder}/{level}"))
        made = spark.read.schema(_NODES).parquet(f"{folder}/{level}")
        found = found.unionByName(made)
        level, largest = level + TASK_LEVELS, -(-largest // TASK_LEAVES)
        leaves = made.filter(F.col("level") == level)
    return found


def prove(rows: DataFrame, group: str, key: str, leaf: str, claimed: str | None = None) -> DataFrame:
    """Every row with its group's root, the dataset's root and its proof, checked against a copy.

    `leaf` names the column with a row's digest and `claimed` that with the digest of
    the copy to check (by default the row itself). Added are `subroot`, `root`,
    `proof` (the digests of the siblings, level by level, joined) and `folded_root`,
    which differs from `root` if the copy does. Leaves ascend by `key`, null first;
    equal keys by digest. Groups ascend by their names, null first. A group of one
    row has its leaf as root, a dataset of one row has an empty proof, and an empty
    table stays empty. Other columns are kept; those with the new names are replaced.
    """
    spark = rows.sparkSession
    folder = f"{checkpoint_root(spark)}/merkle-{uuid.uuid4().hex}"
    made = ["subroot", "root", "proof", "folded_root"]
    rows = rows.drop(*made)
    kept = rows.columns
    tree, at, size, block, top, tops = (free_name(rows, x) for x in ("tree", "at", "size", "block", "top", "tops"))
    named = rows.withColumn(tree, F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))
    placed = with_places(named, [tree, F.col(key).asc_nulls_first(), leaf], at, [tree])
    # One row per group here and in `roots`.
    sizes = placed.groupBy(F.col(tree).alias(f"{tree}_")).agg(F.count(F.lit(1)).alias(size))
    placed = placed.join(sizes, F.col(tree) == F.col(f"{tree}_")).drop(f"{tree}_")

    leaves = placed.select(F.col(tree).alias("tree"), F.lit(0).alias("level"), F.col(at).alias("at"), F.col(leaf).alias("digest"), F.col(size).alias("size"))
    # Partitions derive the levels below by themselves.
    nodes = _nodes_above(leaves, f"{folder}/groups", TASK_LEVELS)
    order, every = Window.orderBy("tree"), Window.partitionBy()
    nodes.filter("size = 1").select("tree", "digest", (F.row_number().over(order) - 1).cast("bigint").alias("at"),
                                    F.count(F.lit(1)).over(every).alias("size")).write.parquet(f"{folder}/roots")
    roots = spark.read.parquet(f"{folder}/roots")
    top_leaves = roots.select(F.lit(TOP).alias("tree"), F.lit(0).alias("level"), "at", "digest", "size")
    nodes = nodes.unionByName(top_leaves).unionByName(_nodes_above(top_leaves, f"{folder}/top", 1).filter("level > 0"))

    placed = (placed.join(roots.select(F.col("tree").alias(f"{tree}_"), F.col("at").alias(top), F.col("size").alias(tops)),
                          F.col(tree) == F.col(f"{tree}_")).drop(f"{tree}_")
              .withColumn(block, F.expr(f"`{at}` div {TASK_LEAVES}")))
    fetched = _fetch(placed, nodes, tree, at, size, block, top, tops)

    def expand(leaves: pa.Table, found: pa.Table) -> pa.Table:
        own: dict[tuple[int, int], str] = dict(zip(leaves[at].to_pylist(), leaves[leaf].to_pylist()))
        low, high, count = min(own), max(own), leaves[size][0].as_py()
        place, groups = leaves[top][0].as_py(), leaves[tops][0].as_py()
        known: dict[bool, dict] = {False: {(0, k): digest for k, digest in own.items()}, True: {}}
        for is_top, level, k, digest in zip(*(found[c].to_pylist() for c in ("is_top", "level", "at", "digest"))):
            known[is_top][level, k] = digest
        depth = len(_runs(0, count))
        _derive(known[False], low, high, count, depth)
        subroot = known[False][depth, 0]
        known[True][0, place] = subroot
        depth = len(_runs(0, groups))
        _derive(known[True], place, place, groups, depth)

        def siblings(nodes: dict, k: int, size: int) -> list[str]:
            return [nodes[level, j] for level, first, end in _runs(k, size) for j in range(first, end) if j != k // ARITY ** level]

        above = siblings(known[True], place, groups)
        proofs, results = [], []
        for k, digest in zip(leaves[at].to_pylist(), leaves[claimed or leaf].to_pylist()):
            below = siblings(known[False], k, count)
            proofs.append("".join(below + above))
            results.append(folded(folded(digest, below, k, count), above, place, groups))
        columns = {c: leaves[c] for c in kept}
        columns |= {"subroot": [subroot] * len(proofs), "root": [known[True][depth, 0]] * len(proofs), "proof": proofs, "folded_root": results}
        return pa.table(columns)

    schema = placed.select(*kept, *[F.lit("").alias(c) for c in made]).schema
    return placed.groupBy(tree, block).cogroup(fetched.groupBy(tree, block)).applyInArrow(expand, schema)


def _fetch(placed: DataFrame, nodes: DataFrame, tree: str, at: str, size: str, block: str, top: str, tops: str) -> DataFrame:
    """The nodes that each partition of leaves lacks: (tree, block, is_top, level, at, digest)."""
    lacking = F.udf(missing_nodes, "array<struct<level:int,at:bigint>>", useArrow=False)
    parts = placed.groupBy(tree, block).agg(F.min(at).alias("low"), F.max(at).alias("high"), F.first(size).alias("leaves"),
                                            F.first(top).alias("place"), F.first(tops).alias("groups"))
    own = parts.select(tree, block, F.lit(False).alias("is_top"), F.col(tree).alias("in"), F.explode(lacking("low", "high", "leaves")).alias("node"))
    above = parts.select(tree, block, F.lit(True).alias("is_top"), F.lit(TOP).alias("in"), F.explode(lacking("place", "place", "groups")).alias("node"))
    wanted = own.unionByName(above).select(F.col(tree).alias("part_tree"), F.col(block).alias("part_block"), "is_top", F.col("in").alias("tree"), "node.level", "node.at")
    return (wanted.join(nodes.select("tree", "level", "at", "digest"), ["tree", "level", "at"])
            .select(F.col("part_tree").alias(tree), F.col("part_block").alias(block), "is_top", "level", "at", "digest"))
