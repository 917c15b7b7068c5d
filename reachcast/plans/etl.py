"""Loading jobs: read raw tables with fixed schemas, clean them and write them.

Each loader binds columns by name and casts them to the declared types (a
missing column or a value that does not cast fails the job), applies the
cleaning rule of its table, writes the clean table with overwrite semantics
(a rerun replaces, never appends) and, where rows are refused, writes them
with a reason to a quarantine table next to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast import schemas
from reachcast.functions.time import day_number
from reachcast.operators.labels import checked_labels
from reachcast.session import checkpoint_root
from reachcast.sources.clean import (clean_forecasts, clean_users, conflicting_users,
                                     parsed_campaigns)
from reachcast.sources.tables import bind_schema
from reachcast.sources.tsv import write_tsv


@dataclass
class LoadReport:
    rows_read: int
    rows_written: int

    @property
    def repeats_removed(self) -> int:
        return self.rows_read - self.rows_written


def load_impressions(raw: DataFrame, out: str) -> LoadReport:
    """Write one row per distinct impression, partitioned by day of hour.

    The log is range-partitioned by hour before deduplication, which both
    satisfies the deduplication's clustering (no second shuffle) and gives
    each writer task a contiguous run of hours, so a day is written by a few
    tasks instead of every task writing a file for every day.
    """
    log = bind_schema(raw, schemas.IMPRESSIONS)
    clean = (log.repartitionByRange("hour", "publisher", "user_id", "received_at", "cpm")
             .dropDuplicates()
             .withColumn("day", day_number("hour")))
    _replace(clean, out, "day")
    # Both counts come from file footers.
    return LoadReport(log.count(), log.sparkSession.read.parquet(out).count())


def _replace(df: DataFrame, out: str, partition_by: str) -> None:
    """Write a partitioned table anew: partitions of an earlier run that `df` lacks go too."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partition_by).parquet(out))


def read_clean_impressions(spark: SparkSession, path: str) -> DataFrame:
    return bind_schema(spark.read.parquet(path), schemas.IMPRESSIONS)


def load_users(raw: DataFrame, out: str, quarantine: str) -> DataFrame:
    """Write one row per usable user; conflicting ids go to quarantine with all their rows."""
    users = bind_schema(raw, schemas.USERS)
    conflicting_users(users).withColumn("reason", F.lit("conflicting_records")) \
        .write.mode("overwrite").parquet(quarantine)
    clean_users(users).write.mode("overwrite").parquet(out)
    return bind_schema(users.sparkSession.read.parquet(out), schemas.USERS)


def load_campaigns(raw: DataFrame, out: str, quarantine: str) -> DataFrame:
    """Write parsed campaigns (integer id arrays); invalid ones go to quarantine with reasons."""
    parsed = parsed_campaigns(bind_schema(raw, schemas.CAMPAIGNS)).persist()
    reason = F.concat_ws(",",
                         F.when(F.col("publishers_problem").isNotNull(),
                                F.concat(F.lit("publishers_"), F.col("publishers_problem"))),
                         F.when(F.col("user_ids_problem").isNotNull(),
                                F.concat(F.lit("user_ids_"), F.col("user_ids_problem"))))
    bad = F.col("publishers_problem").isNotNull() | F.col("user_ids_problem").isNotNull()
    (parsed.where(bad).select(*schemas.CAMPAIGNS.fieldNames(), reason.alias("reason"))
     .write.mode("overwrite").parquet(quarantine))
    (parsed.where(~bad)
     .select("campaign_id", "cpm", "hour_start", "hour_end",
             F.col("publisher_ids"), "audience_size", F.col("user_id_list").alias("user_ids"))
     .write.mode("overwrite").parquet(out))
    parsed.unpersist()
    return read_parsed_campaigns(raw.sparkSession, out)


def read_parsed_campaigns(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        "campaign_id", "cpm", "hour_start", "hour_end", "publisher_ids", "audience_size", "user_ids")


def load_answers(raw: DataFrame, campaigns: DataFrame, out: str, rejected: str) -> DataFrame:
    """Write one validated label row per known campaign; rejected rows get a reason."""
    checked = checked_labels(bind_schema(raw, schemas.ANSWERS),
                             bind_schema(campaigns, schemas.CAMPAIGNS)).persist()
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(rejected)
    (checked.where(F.col("reason").isNull()).drop("reason")
     .write.mode("overwrite").parquet(out))
    checked.unpersist()
    return bind_schema(raw.sparkSession.read.parquet(out), schemas.ANSWERS)


def load_forecasts(raw: DataFrame, out: str) -> DataFrame:
    """Write distinct forecasts with NaN made null, partitioned by run_id."""
    clean = clean_forecasts(bind_schema(raw, schemas.FORECASTS))
    _replace(clean, out, "run_id")
    # With the schema given, a run named 007 stays a string.
    return bind_schema(raw.sparkSession.read.schema(schemas.FORECASTS).parquet(out), schemas.FORECASTS)


def merge_users(existing: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of user records into an existing users table by user_id.

    Within each side exact repeats count once and ids with differing rows are
    conflicting: they take no part in the merge. A batch row replaces the
    existing row of its id (nulls included); other existing rows stay.
    Returns the merged table and a change log (user_id, change) with change
    'inserted', 'updated' or 'conflicting'.
    """
    old = clean_users(existing)
    new = clean_users(batch)
    conflicts = (conflicting_users(existing).select("user_id")
                 .unionByName(conflicting_users(batch).select("user_id")).distinct())
    o = old.select("user_id", *[F.col(c).alias(f"_o_{c}") for c in ("sex", "age", "city_id")],
                   F.lit(True).alias("_old"))
    n = new.select("user_id", *[F.col(c).alias(f"_n_{c}") for c in ("sex", "age", "city_id")],
                   F.lit(True).alias("_new"))
    j = o.join(n, "user_id", "full")
    merged = j.select("user_id", *[
        F.when(F.col("_new"), F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c)
        for c in ("sex", "age", "city_id")])
    same = F.lit(True)
    for c in ("sex", "age", "city_id"):
        same = same & F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    changes = (j.select("user_id", F.when(F.col("_new") & F.col("_old").isNull(), F.lit("inserted"))
                        .when(F.col("_new") & F.col("_old") & ~same, F.lit("updated")).alias("change"))
               .where(F.col("change").isNotNull())
               .unionByName(conflicts.withColumn("change", F.lit("conflicting"))))
    return merged, changes


def upsert_users(existing: DataFrame, batch: DataFrame, table: str, change_log: str) -> DataFrame:
    """Merge `batch` into the users table at `table` and write the change log.

    The merge result is checkpointed to the shared checkpoint folder before
    it is written, so `existing` may be read from `table` itself.
    """
    checkpoint_root(existing.sparkSession)
    merged, changes = merge_users(bind_schema(existing, schemas.USERS),
                                  bind_schema(batch, schemas.USERS))
    merged = merged.checkpoint(eager=True)
    changes = changes.checkpoint(eager=True)
    merged.write.mode("overwrite").parquet(table)
    changes.write.mode("overwrite").parquet(change_log)
    return bind_schema(existing.sparkSession.read.parquet(table), schemas.USERS)


def export_forecast(forecasts: DataFrame, run_id: str, path: str) -> DataFrame:
    """Write one run's forecasts as the submission file, ordered by campaign_id.

    The file has a header with the three target names, tab separators and no
    id column; NaN and null are written as empty fields.
    """
    run = (bind_schema(forecasts, schemas.FORECASTS).where(F.col("run_id") == run_id)
           .distinct().drop("run_id"))
    write_tsv(run, path, ["campaign_id"], schemas.TARGETS)
    return run.orderBy("campaign_id")
