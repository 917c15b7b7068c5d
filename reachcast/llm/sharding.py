"""Sharding along a Hilbert curve through the documents' metadata.

Each metadata column is one dimension. Its distinct values are numbered in order
and the numbers scaled to a grid, so that a value that most documents share takes
no more of the grid than any other. The Hilbert curve visits every cell of the grid
and moves to a neighbouring cell at each step. Documents are sorted along it and the
order is cut into runs of equally many rows, the shards. Each shard then spans a
short stretch of every dimension at once, and a reader that filters by any of them
can skip most files by their minimum and maximum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachcast.llm.positions import with_places
from reachcast.llm.text import free_name

# Steps of the grid in each dimension, as a power of two.
GRID_BITS = 10


def hilbert_index(cells: np.ndarray, bits: int = GRID_BITS) -> np.ndarray:
    """Each row's place along the Hilbert curve; `cells` has one column of 0 to 2^bits - 1 per dimension.

    From the top bit down, the part of the curve within a sub-cube is turned into the
    standard one by swapping or mirroring the lower bits. What is left is the Gray code
    of the place, bit by bit over all dimensions.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        top, low = 1 << bit, (1 << bit) - 1
        for axis in axes:
            mirrored = (axis & top) > 0
            swapped = np.where(mirrored, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(mirrored, low, swapped)
            axis ^= swapped
    place = np.zeros(axes.shape[1], np.int64)
    seen = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            seen ^= axis >> bit & 1
            place = place << 1 | seen
    return place


def _with_cell(df: DataFrame, column: str, name: str, bits: int) -> DataFrame:
    """Add `name`, the grid step of `column`; null is a value of its own, before all others."""
    value, rank = f"{name}_value", f"{name}_rank"
    values = with_places(df.select(F.col(column).alias(value)).distinct(), [F.col(value).asc_nulls_first()], rank)
    last = values.agg(F.coalesce(F.max(rank), F.lit(0)).alias("last")).first()["last"]
    step = F.expr(f"cast({rank} * {1 << bits} div {last + 1} as int)")
    return df.join(values.select(value, step.alias(name)), F.col(column).eqNullSafe(F.col(value))).drop(value)


def shard_by_curve(df: DataFrame, dimensions: list[str], shards: int, ties: list[Column | str], bits: int = GRID_BITS) -> DataFrame:
    """Every row of `df` with `shard` (from 0) and `slot`, its place in the shard (gapless from 0).

    Shards differ by at most one row; with fewer rows than shards some stay empty.
    Rows of one grid cell are sorted by `ties`, and rows equal in those too follow
    each other in no set order. Nulls sort first. Other columns are kept, whatever
    their names; input columns `shard` and `slot` are replaced. An empty table stays empty.
    """
    if bits * len(dimensions) > 62:
        raise ValueError("the grid has more cells than a long integer can number")
    df = df.drop("shard", "slot")
    curve, place = free_name(df, "curve"), free_name(df, "place")
    cells = [free_name(df, f"cell_{k}") for k in range(len(dimensions))]

    @F.pandas_udf("bigint")
    def index(grid: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(grid.to_numpy(), bits))

    placed = df
    for column, cell in zip(dimensions, cells):
        placed = _with_cell(placed, column, cell, bits)
    placed = placed.withColumn(curve, index(F.struct(*cells))).drop(*cells)
    placed = with_places(placed, [curve, *ties], place)
    rows = placed.count()
    # Shard s begins at the smallest place p with p * shards >= s * rows.
    shard = F.expr(f"{place} * {shards} div {max(rows, 1)}")
    start = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col(place) - start)
            .withColumn("shard", F.col("shard").cast("int")).drop(curve, place))


def write_shards(sharded: DataFrame, path: str, file_rows: int = 1_000_000) -> None:
    """Write one folder `shard=<n>` per shard, its files in the order of the curve, each of at most `file_rows` rows."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.option("maxRecordsPerFile", file_rows).partitionBy("shard").parquet(path))
