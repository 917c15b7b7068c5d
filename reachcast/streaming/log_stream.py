"""Incremental jobs over the impression log as it arrives.

All streaming jobs share one shape:

* The log is read with `readStream` from a folder of arriving Parquet files,
  with the fixed impression schema, in arrival (`received_at`) order.
* Double-logged rows are dropped, however late the repeat: a batch keeps its
  distinct rows that no earlier batch has stored for the same days. Only those
  days are read, and every row that is new is processed, whenever it arrives.
* Each micro-batch is handed to `foreachBatch`, which writes the batch's
  contribution (a delta) under a folder named by the batch id, then
  recomputes only the keys the batch touched and rewrites their partitions
  of the output table. Replaying a batch after a failure rewrites the same
  delta folder and the same partitions with the same content, so every
  batch takes effect exactly once, and a restart resumes from the
  checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast import schemas
from reachcast.functions.time import day_number

def read_log_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The arriving impression files as a stream."""
    reader = spark.readStream.schema(schemas.IMPRESSIONS).option("pathGlobFilter", "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def new_rows(batch: DataFrame, stored: str, batch_id: int) -> DataFrame:
    """The distinct rows of a batch that no earlier one had; they are added to `stored`.

    A repeat has the arrival time of the first copy, so only stored rows that arrived in
    the time span of the batch are read. Files in order of arrival have hardly any.
    """
    spark = batch.sparkSession
    names = schemas.IMPRESSIONS.fieldNames()
    rows = batch.select(*names).withColumn("day", day_number("hour"))
    arrived = F.col("received_at")
    spans = rows.groupBy("day").agg(F.min(arrived).alias("first"), F.max(arrived).alias("last")).collect()
    first, last = (pick((s[name] for s in spans if s[name] is not None), default=None) for pick, name in ((min, "first"), (max, "last")))
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in schemas.IMPRESSIONS), "day bigint"])
    near = arrived.isNull() if first is None else arrived.isNull() | arrived.between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))
    earlier = read_deltas(spark, stored, schema).where(F.col("day").isin([s["day"] for s in spans]) & (F.col("batch") < batch_id) & near)
    both = rows.withColumn("_old", F.lit(False)).unionByName(earlier.select(*names, "day", F.lit(True).alias("_old")))
    fresh = both.groupBy(*names, "day").agg(F.max("_old").alias("_old")).where("not _old").drop("_old")
    write_delta(fresh, stored, batch_id, ["day"])
    return spark.read.schema(schemas.IMPRESSIONS).parquet(f"{stored}/batch={batch_id}")


def write_delta(batch: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one batch's delta rows to `path/batch=<id>`, replacing an earlier attempt."""
    writer = batch.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch={batch_id}")


def read_deltas(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All delta rows written so far (empty before the first batch)."""
    try:
        return spark.read.schema(f"{schema}, batch long").parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch long")


def rewrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in `df` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def run_stream(spark: SparkSession, landing: str, checkpoint: str,
               handle_batch: Callable[[DataFrame, int], None],
               files_per_batch: int | None = None, stop_after_batches: int | None = None) -> None:
    """Process every file present in `landing`, then stop.

    `stop_after_batches` ends the run early after that many batches; a later
    run with the same checkpoint resumes where it stopped.
    """
    done = {"n": 0}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        handle_batch(new_rows(batch, f"{checkpoint}-rows", batch_id), batch_id)
        done["n"] += 1

    stream = read_log_stream(spark, landing, files_per_batch)
    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if stop_after_batches is None:
        query.awaitTermination()
        return
    while query.isActive and done["n"] < stop_after_batches:
        query.awaitTermination(0.5)
    query.stop()
