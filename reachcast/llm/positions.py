"""Places of rows in a global order, without one task for the order."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachcast.llm.text import free_name
from reachcast.session import checkpoint_root


def with_places(df: DataFrame, order: list[Column | str], name: str, groups: list[str] | None = None) -> DataFrame:
    """Add `name`, the number of rows before this one in `order`; with `groups`, of the same group.

    The order must begin with the groups. Rows are sorted in ranges and written, so
    that their places stay as they are when an executor is lost; a row's place is
    its place in its part of the file plus the rows of the earlier parts. Rows that
    are equal in `order` follow each other in no set order.
    """
    spark, groups = df.sparkSession, groups or []
    part, at, before = (free_name(df, f"{name}_{x}") for x in ("part", "row", "before"))
    path = f"{checkpoint_root(spark)}/places-{uuid.uuid4().hex}"
    (df.orderBy(*order).withColumn(part, F.spark_partition_id())
     .withColumn(at, F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path)

    # One row per part and group; a group of many parts is one of few.
    sizes = rows.groupBy(*groups, part).agg(F.count(F.lit(1)).alias("n"), F.min(at).alias("first"))
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*[F.col(g).alias(f"{before}_{g}") for g in groups], F.col(part).alias(f"{before}_part"),
                          (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias(before))
    same = F.col(part) == F.col(f"{before}_part")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"{before}_{g}"))
    return (rows.join(starts, same).withColumn(name, F.col(at) + F.col(before))
            .drop(part, at, before, f"{before}_part", *[f"{before}_{g}" for g in groups]))
