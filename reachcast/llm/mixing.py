"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words; every one of its documents is then
expected `target / source size` times in the mix. Laid end to end along a line,
the documents of a source each cover that length, and a document is emitted
once for every whole number, shifted by one random offset per source, that its
stretch crosses. So a document's copies differ from the expected number by less
than one, and neighbours balance each other. Documents lie along the line by
size, which keeps the words taken close to the target.

A source may hold most of the corpus. Its line is therefore built in two steps:
documents are counted per cell (size class and hash), the few cells of a source
are added up, and each cell then numbers its own documents.

The whole numbers may miss the few largest documents of a small source. Several
random offsets are therefore tried on the cells, and the one that comes closest
to the target is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachcast.llm.text import words_of
from reachcast.session import checkpoint_root

# Weights of the sources in name order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
# No source is taken more than this many times over.
MAX_REPEATS = 3.0
# Documents of one size class are spread over this many cells.
CELLS_PER_CLASS = 64
# Random offsets tried per source.
OFFSETS = 16
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Targets for a table of (source, source_size), one row per source.

    The targets share the sum of all sizes by weight; none exceeds
    `max_repeats` times its source, and what is cut off goes to the others by
    weight. That is `min(limit, level * weight)` for the one level at which the
    targets add up: with sources in order of limit / weight, those below the
    level come first.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    order = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (order + 1).cast("int")))
    limit = F.col("source_size") * F.lit(max_repeats)
    weighted = weighted.withColumn("limit", limit).withColumn("ratio", limit / F.col("weight"))
    line = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(Window.partitionBy())
    cut = F.coalesce(F.sum("limit").over(line.rowsBetween(Window.unboundedPreceding, -1)),
                     F.lit(0.0))
    weight_left = F.sum("weight").over(line.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (total - cut) / weight_left).withColumn(
        "place", F.row_number().over(line))
    open_level = F.when(F.col("level") <= F.col("ratio"), F.struct("place", "level"))
    level = F.min(open_level).over(Window.partitionBy()).getField("level")
    target = F.least(F.col("limit"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(df: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Add `size`, `source_size`, `target` and `copies` to every row of (doc_id, text, source).

    `size` counts words. A null text has size 0; null sources form one source
    that comes last in name order. A source without words has target 0 and no
    copies. Repeated rows are separate documents. Other columns are kept, and
    any column of the input that has one of the new names is replaced.
    """
    made = ["size", "source_size", "target", "copies"]
    size = F.size(words_of(F.col("text"))).cast("bigint")
    # A name for every source, the null one too, that plain joins can match.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    # Eight classes per doubling of the size, then a hash: no cell grows with one source alone.
    size_class = F.floor(F.log2(F.col("size") + 1) * 8).cast("int")
    cell = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(CELLS_PER_CLASS)).cast("int")
    sized = (df.drop(*made).withColumn("size", size).withColumn("_key", key)
             .withColumn("_class", size_class).withColumn("_cell", cell))

    path = f"{checkpoint_root(df.sparkSession)}/mix-cells-{uuid.uuid4().hex}"
    (sized.groupBy("source", "_key", "_class", "_cell")
     .agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words")).write.parquet(path))
    cells = df.sparkSession.read.parquet(path)
    sizes = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).select(
        key.alias("_key"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_expected"))
    earlier = (Window.partitionBy("_key").orderBy("_class", "_cell")
               .rowsBetween(Window.unboundedPreceding, -1))
    cells = cells.withColumn("_before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).join(targets, "_key")
    offsets = _closest_offsets(cells, seed)
    plan = (cells.join(offsets, "_key")
            .select("_key", "_class", "_cell", "_before", "source_size", "target", "_expected", "_offset"))

    within = Window.partitionBy("_key", "_class", "_cell").orderBy("size", "doc_id")
    placed = (sized.withColumn("_number", F.row_number().over(within))
              .join(plan, ["_key", "_class", "_cell"]))
    place = F.col("_before") + F.col("_number")
    copies = _crossed(place, F.col("_offset")) - _crossed(place - 1, F.col("_offset"))
    return (placed.withColumn("copies", copies.cast("int"))
            .drop("_key", "_class", "_cell", "_before", "_number", "_expected", "_offset"))


def _crossed(place: Column, offset: Column) -> Column:
    """Whole numbers passed after `place` documents of `_expected` copies each."""
    return F.floor(place * F.col("_expected") + offset)


def _closest_offsets(cells: DataFrame, seed: int) -> DataFrame:
    """(_key, _offset): of each source's random offsets the one whose words come closest to the target."""
    def offset(trial: int) -> Column:
        return F.pmod(F.xxhash64("_key", F.lit(seed), F.lit(trial)), F.lit(1 << 20)) / F.lit(float(1 << 20))

    def taken(trial: int) -> Column:
        copies = _crossed(F.col("_before") + F.col("rows"), offset(trial)) - _crossed(F.col("_before"), offset(trial))
        return F.sum(copies * F.col("words") / F.col("rows")).alias(f"taken_{trial}")

    tried = cells.groupBy("_key", "target").agg(*map(taken, range(OFFSETS)))
    misses = [F.struct(F.abs(F.col(f"taken_{t}") - F.col("target")).alias("miss"), offset(t).alias("offset"))
              for t in range(OFFSETS)]
    return tried.select("_key", F.array_min(F.array(*misses))["offset"].alias("_offset"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes; documents without copies are left out."""
    return (mixed.filter("copies > 0")
            .withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))))
