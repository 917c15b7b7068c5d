"""Removal of repeated passages by overlapping three-line windows.

Every run of three consecutive lines of a document is hashed. A window found
more than once in the corpus marks its lines as repeated everywhere but at its
first place; windows overlap, so a longer passage is covered by merging the
marked lines. What is left of a document are its unmarked lines and the blank ones beside them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachcast.llm.text import free_name
from reachcast.session import checkpoint_root

WINDOW_LINES = 3


def _is_solid(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\x0b\x0c\r")) != ""


def _lines(text: Column) -> Column:
    """Lines that hold more than white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), _is_solid)


def _windows(df: DataFrame) -> DataFrame:
    """(doc_id, text_hash, at, h1, h2): one row per window; 128 bits tell windows apart."""
    lines = df.select("doc_id", F.xxhash64("text").alias("text_hash"), _lines(F.col("text")).alias("lines"))
    last = F.greatest(F.size("lines") - WINDOW_LINES, F.lit(0))

    def hashes(at: Column) -> Column:
        run = [F.get("lines", at + k) for k in range(WINDOW_LINES)]
        return F.struct(at.alias("at"), F.xxhash64(*run).alias("h1"),
                        F.xxhash64(F.lit(1), *run).alias("h2"))

    return (lines.filter(F.size("lines") > 0)
            .select("doc_id", "text_hash", F.explode(F.transform(F.sequence(F.lit(0), last), hashes)).alias("w"))
            .select("doc_id", "text_hash", "w.*"))


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once.

    A column of its own would not do: a later filter puts its expression wherever
    it is named, and inside a function over lines it would run again for each line.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _lines_left(text: Column, starts: Column) -> Column:
    """The lines of `text` outside the windows that begin at `starts`, with the blank ones that stay."""
    covered = F.flatten(F.transform(starts, lambda s: F.sequence(s, s + WINDOW_LINES - 1)))

    def left(lines: Column, places: Column, kept: Column) -> Column:
        def with_blanks(line: Column, at: Column) -> Column:
            """A kept line, the blank ones before it and, where a passage is missing after it, those behind it."""
            first = F.coalesce(F.get(places, line - 1) + 1, F.lit(0))
            following = F.coalesce(F.get(places, line + 1), F.size(lines))
            end = F.when(F.get(kept, at + 1) == line + 1, F.get(places, line) + 1).otherwise(following)
            # Picked one by one: a slice would read the whole text for each line.
            return F.transform(F.sequence(first, end - 1), lambda line: F.get(lines, line))

        return F.flatten(F.transform(kept, with_blanks))

    def solid(lines: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda at: _is_solid(F.get(lines, at)))

    return _given(F.split(text, "\n"), lambda lines: _given(solid(lines), lambda places: _given(
        F.array_except(F.sequence(F.lit(0), F.size(places) - 1), covered), lambda kept: left(lines, places, kept))))


def remove_repeated_lines(df: DataFrame) -> DataFrame:
    """Every row of (doc_id, text), its text without repeated passages, plus `n_removed` lines.

    The first place of a window is the one in the smallest doc_id (null first),
    then the earliest line. Lines without a word are not part of windows; a
    document of fewer than three other lines is one window of all of them. They
    stay, unless the lines before and after them go or the text begins or ends there. A
    text that loses nothing is returned as it was, null and empty texts too; one
    that loses every line becomes empty. Rows equal in doc_id and text are one
    document logged twice: they count as one place and are treated alike. Other
    columns are kept, and an input column `n_removed` is replaced.
    """
    spark = df.sparkSession
    df = df.drop("n_removed")
    folder = f"{checkpoint_root(spark)}/line-windows-{uuid.uuid4().hex}"
    _windows(df).write.parquet(f"{folder}/all")
    windows = spark.read.parquet(f"{folder}/all")
    place = F.struct("doc_id", "text_hash", "at")
    firsts = (windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .filter("first < last").drop("last"))
    # Written so that a window found in a third of all documents can be split in the join below.
    firsts.write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts")

    later = windows.join(firsts, ["h1", "h2"]).filter(place > F.col("first"))
    marked = later.groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("starts"))
    starts, hash_name, id_name = (free_name(df, x) for x in ("starts", "text_hash", "marked_id"))
    marked = marked.select(F.col("doc_id").alias(id_name), F.col("text_hash").alias(hash_name),
                           F.col("starts").alias(starts))
    joined = df.join(marked, F.col("doc_id").eqNullSafe(F.col(id_name))
                     & (F.xxhash64("text") == F.col(hash_name)), "left")

    rest = free_name(joined, "rest")
    hit = F.col(starts).isNotNull()
    cut = joined.withColumn(rest, F.when(hit, _lines_left(F.col("text"), F.col(starts))))
    return (cut.withColumn("n_removed", F.when(hit, F.size(F.split("text", "\n")) - F.size(rest)).otherwise(0))
            .withColumn("text", F.when(hit, F.array_join(rest, "\n")).otherwise(F.col("text")))
            .drop(starts, hash_name, id_name, rest))
