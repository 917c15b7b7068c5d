"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachcast.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is its component's smallest node.

    Each round points the larger neighbours of a node, then the smaller ones, at
    the smallest of them all, until every link leads straight to its root. A hub
    is reduced to one row by a partial minimum before it is joined. Each round's
    links are written to the shared folder, so lineage stays short and a lost
    executor costs no earlier round. No links: no rows.
    """
    spark = links.sparkSession
    folder = f"{checkpoint_root(spark)}/components-{uuid.uuid4().hex}"

    def written(df: DataFrame, step: int) -> DataFrame:
        df.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    current = written(links.select(larger, smaller).filter("a <> b").distinct(), 0)
    before, step = None, 1
    while (state := fingerprint(current)) != before:
        before = state
        current = written(_small_star(_large_star(current)), step)
        step += 1
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    joined = links.join(least, "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return joined.union(least.select("a", F.col("root").alias("b"))).distinct()
