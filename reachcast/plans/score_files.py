"""Scoring a forecast file against a label file that share nothing but their order of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachcast.operators.evaluation import score_by
from reachcast.operators.ordering import with_positions
from reachcast.schemas import TARGETS
from reachcast.sources.tsv import read_tsv

_SHARES = T.StructType([T.StructField(target, T.DoubleType()) for target in TARGETS])


def _numbered(spark: SparkSession, path: str) -> DataFrame:
    """The file's rows with their line number, which Spark keeps within each block of the file."""
    rows = read_tsv(spark, path, _SHARES, ["_metadata.file_block_start"])
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    return with_positions(rows, ["file_block_start", "_row"], "line").select("line", *TARGETS)


def score_forecast_file(spark: SparkSession, forecast_path: str, label_path: str) -> DataFrame:
    """One row: the lines that both tab-separated files have, and the headline score over them.

    Columns go by the header. Empty fields are skipped; without a usable pair in
    one of the columns the score is null. A missing column is an error.
    """
    labels = _numbered(spark, label_path).select("line", *[F.col(t).alias(f"_{t}") for t in TARGETS])
    pairs = _numbered(spark, forecast_path).join(labels, "line")
    long = pairs.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("p"), F.col(f"_{t}").alias("y")) for t in TARGETS])))
    return score_by(long, []).select(F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_lines"), "score")
