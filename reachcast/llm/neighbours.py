"""Each row beside the next one in descending key order, without a single task for the order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 256


def _range_of(key: Column, bounds: list) -> Column:
    """The number of bounds below `key`, found by halving."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key > F.lit(bounds[middle]), search(middle + 1, high)).otherwise(search(low, middle))
    return search(0, len(bounds))


def with_next(df: DataFrame, key: str, columns: list[str], ranges: int = RANGES) -> DataFrame:
    """Add `next_<column>` from the row with the next smaller `key`; the last row gets the first one's.

    Rows are dealt into ranges of keys that end at real keys. The row at the end
    of a range also visits the range above it, as the neighbour of that range's
    last row. Null keys count as the smallest. Of rows with equal keys, each
    one's neighbour is another of them, in no set order, but for the last.
    """
    place = F.coalesce(F.col(key).cast("bigint"), F.lit(-(1 << 63)))
    shares = [i / ranges for i in range(1, ranges)] + [1.0]
    found = df.agg(F.percentile_approx(place, shares, 10 * ranges).alias("bounds"), F.max(place).alias("top")).first()
    if found["bounds"] is None:
        return df.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    bounds = sorted({*found["bounds"], found["top"]})
    own = _range_of(place, bounds)
    top = len(bounds) - 1
    # A bound is the largest key of its range; the first range is followed by the largest key of all.
    visited = F.when(place.isin(bounds), F.when(own == top, F.lit(0)).otherwise(own + 1))
    seats = F.filter(F.array(F.struct(own.alias("range"), F.lit(0).alias("guest")),
                             F.struct(visited.alias("range"), F.lit(1).alias("guest"))),
                     lambda seat: seat["range"].isNotNull())
    # Plain columns: Spark then sees that all neighbours can be read in one pass over one sort.
    seated = (df.withColumn("_place", place).withColumn("_seat", F.explode(seats))
              .withColumn("_range", F.col("_seat.range")).withColumn("_guest", F.col("_seat.guest")).drop("_seat"))
    order = Window.partitionBy("_range").orderBy("_guest", F.desc("_place"))
    following = [F.lead(column).over(order).alias(f"next_{column}") for column in columns]
    return seated.select("*", *following).filter("_guest = 0").drop("_place", "_range", "_guest")
