"""Equal-width histograms with every bin present.

Bins run from the minimum to the maximum of the values (a constant column is
widened by 0.5 each way); bin b covers [lo + b*w, lo + (b+1)*w) and the last
bin also holds the maximum. Nulls are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _edges(stats: DataFrame, bins: int) -> DataFrame:
    lo = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo"))
    hi = F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi"))
    return (stats.withColumn("_l", lo).withColumn("_h", hi)
            .withColumn("_w", (F.col("_h") - F.col("_l")) / F.lit(float(bins))))


def bin_index(value, lo, width, bins: int):
    """Bin of `value`; the maximum falls in the last bin."""
    return F.least(F.floor((value - lo) / width), F.lit(bins - 1)).cast("int")


def equal_width_histogram(df: DataFrame, value: str, group_cols: list[str] | None = None,
                          bins: int = 10, count_name: str = "n_rows") -> DataFrame:
    """Per group: bin, lower, upper and the count of values in each of `bins` bins."""
    group_cols = list(group_cols or [])
    values = df.select(*group_cols, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    stats = _edges(values.groupBy(*group_cols).agg(F.min("_v").alias("_lo"),
                                                   F.max("_v").alias("_hi")), bins)
    if group_cols:
        # One stats row per group; the planner sizes this join at run time.
        placed = values.join(stats.select(*group_cols, "_l", "_w"), group_cols, "inner")
        counts = (placed.groupBy(*group_cols, bin_index(F.col("_v"), F.col("_l"), F.col("_w"),
                                                         bins).alias("bin"))
                  .agg(F.count(F.lit(1)).alias(count_name)))
        frame = stats.select(*group_cols, "_l", "_w",
                             F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
        keys = group_cols + ["bin"]
    else:
        row = stats.first()
        if row is None or row["_l"] is None:
            return df.sparkSession.createDataFrame(
                [], f"bin int, lower double, upper double, {count_name} bigint")
        lo, width = float(row["_l"]), float(row["_w"])
        counts = (values.groupBy(bin_index(F.col("_v"), F.lit(lo), F.lit(width), bins).alias("bin"))
                  .agg(F.count(F.lit(1)).alias(count_name)))
        frame = (df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
                 .withColumn("_l", F.lit(lo)).withColumn("_w", F.lit(width)))
        keys = ["bin"]
    out = frame.join(counts, keys, "left")
    return out.select(
        *group_cols, "bin",
        (F.col("_l") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_l") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))
