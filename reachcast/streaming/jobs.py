"""Streaming jobs over the arriving impression log (see `log_stream`).

Every job takes the landing folder of arriving files, an output folder and
a state folder (query checkpoint plus delta tables), processes whatever has
arrived and returns the current output table. Running it again after more
files land, or after a stop, continues from the checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast import schemas
from reachcast.functions.time import CYCLIC, day_number, harmonics, hour_end_time, hour_of_day, is_weekend
from reachcast.operators.profiles import profiles_from_cells
from reachcast.sources.clean import clean_users, valid_campaigns
from reachcast.streaming.log_stream import read_deltas, rewrite_partitions, run_stream, write_delta

# Buckets of the keyed output tables; a batch rewrites only the buckets it touched.
BUCKETS = 64


def _bucket(col: str):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def _touched(df: DataFrame, col: str) -> list:
    """Distinct partition values touched by a batch (at most the partition count)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def _read_output(spark: SparkSession, out: str, columns: list[str], schema: str) -> DataFrame:
    try:
        return spark.read.parquet(out).select(*columns)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# Clean log ----------------------------------------------------------------------------------

def append_impressions(spark: SparkSession, landing: str, table: str, state: str,
                       files_per_batch: int | None = None,
                       stop_after_batches: int | None = None) -> DataFrame:
    """Append each batch's new distinct rows to the clean table, exactly once.

    Rows land under `table/batch=<id>/day=<day>`; the folder of a batch is
    written by one job commit and replaced if the batch is replayed.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_delta(batch.withColumn("day", day_number("hour")), table, batch_id, ["day"])

    run_stream(spark, landing, f"{state}/checkpoint", handle, files_per_batch, stop_after_batches)
    return _read_output(spark, table, list(schemas.IMPRESSIONS.fieldNames()),
                        "hour bigint, cpm double, publisher bigint, user_id bigint, "
                        "received_at timestamp_ntz")


# Hourly traffic --------------------------------------------------------------------------

def stream_traffic_by_hour(spark: SparkSession, landing: str, out: str, state: str,
                           files_per_batch: int | None = None,
                           stop_after_batches: int | None = None) -> DataFrame:
    """Distinct impressions and distinct users per hour, kept current by day partition."""
    cells_path = f"{state}/cells"
    cell_schema = "hour bigint, user_id bigint, n bigint, day bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        cells = (batch.groupBy("hour", "user_id").agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("day", day_number("hour")))
        write_delta(cells, cells_path, batch_id, ["day"])
        days = _touched(read_deltas(spark, cells_path, cell_schema).where(F.col("batch") == batch_id), "day")
        if not days:
            return
        hours = (read_deltas(spark, cells_path, cell_schema).where(F.col("day").isin(days))
                 .groupBy("day", "hour")
                 .agg(F.sum("n").alias("n_impressions"), F.countDistinct("user_id").alias("n_users")))
        rewrite_partitions(hours, out, "day")

    run_stream(spark, landing, f"{state}/checkpoint", handle, files_per_batch, stop_after_batches)
    return _read_output(spark, out, ["hour", "n_impressions", "n_users"],
                        "hour bigint, n_impressions bigint, n_users bigint")


def stream_hourly_traffic_with_cutoff(spark: SparkSession, landing: str, out: str, late_table: str,
                                      state: str, origin: str = schemas.HOUR_ZERO,
                                      grace_hours: int = 24, files_per_batch: int | None = None,
                                      stop_after_batches: int | None = None,
                                      close_all_at_end: bool = True) -> DataFrame:
    """On-time and late impression counts per hour, each hour closed at its cutoff.

    A row is on time when it arrives at most `grace_hours` after its hour
    ends; later rows are written unchanged to `late_table`. An hour appears in
    the output once the newest arrival has passed its cutoff, with its
    on-time count final from then on (late rows still add to n_late). With
    `close_all_at_end`, hours still open when the input is exhausted are
    closed too.
    """
    counts_path = f"{state}/counts"
    progress_path = f"{state}/progress"
    count_schema = "hour bigint, on_time boolean, n bigint, day bigint"
    cutoff = F.timestamp_add("HOUR", F.lit(grace_hours), hour_end_time("hour", origin))

    def emit(days: list, closed_before) -> None:
        if not days:
            return
        counts = read_deltas(spark, counts_path, count_schema).where(F.col("day").isin(days))
        hours = (counts.groupBy("day", "hour")
                 .agg(F.sum(F.when(F.col("on_time"), F.col("n")).otherwise(0)).alias("n_on_time"),
                      F.sum(F.when(~F.col("on_time"), F.col("n")).otherwise(0)).alias("n_late"))
                 .where(cutoff <= closed_before if closed_before is not None else F.lit(True)))
        rewrite_partitions(hours, out, "day")

    def progress_until(batch_id: int):
        p = read_deltas(spark, progress_path, "newest timestamp_ntz")
        return p.where(F.col("batch") <= batch_id).agg(F.max("newest")).first()[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_on_time", F.col("received_at") <= cutoff).persist()
        write_delta(rows.where(~F.col("_on_time")).drop("_on_time"), late_table, batch_id)
        counts = (rows.groupBy("hour", F.col("_on_time").alias("on_time"))
                  .agg(F.count(F.lit(1)).alias("n")).withColumn("day", day_number("hour")))
        write_delta(counts, counts_path, batch_id, ["day"])
        write_delta(rows.agg(F.max("received_at").alias("newest")), progress_path, batch_id)
        rows.unpersist()
        before = progress_until(batch_id - 1)
        now = progress_until(batch_id)
        known = read_deltas(spark, counts_path, count_schema).where(F.col("batch") <= batch_id)
        newly_closed = known.where((cutoff <= F.lit(now)) &
                                   ((cutoff > F.lit(before)) if before is not None else F.lit(True)))
        touched = known.where(F.col("batch") == batch_id)
        days = _touched(newly_closed.select("day").unionByName(touched.select("day")), "day")
        emit(days, now)

    run_stream(spark, landing, f"{state}/checkpoint", handle, files_per_batch, stop_after_batches)
    if close_all_at_end and stop_after_batches is None:
        counts = read_deltas(spark, counts_path, count_schema)
        emit(_touched(counts, "day"), None)
    return _read_output(spark, out, ["hour", "n_on_time", "n_late"],
                        "hour bigint, n_on_time bigint, n_late bigint")


# Profiles ------------------------------------------------------------------------------------

CELL_SCHEMA = ("user_id bigint, publisher bigint, n bigint, cpm_sum double, cpm_n bigint, "
               "time_sum bigint, weekend_sum bigint, h0_sum double, h1_sum double, "
               "sex int, age int, city_id int")


def _batch_cells(batch: DataFrame, users: DataFrame, mode: str = CYCLIC) -> DataFrame:
    """Per (user_id, publisher): sums over the batch's rows of known users."""
    h0, h1 = harmonics("hour", mode)
    # Dealt out by user, the rows need no further shuffle for the join.
    return (batch.repartition("user_id").groupBy("user_id", "publisher")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("cpm").alias("cpm_sum"),
                 F.count("cpm").alias("cpm_n"), F.sum(hour_of_day("hour")).alias("time_sum"),
                 F.sum(is_weekend("hour")).alias("weekend_sum"),
                 F.sum(h0).alias("h0_sum"), F.sum(h1).alias("h1_sum"))
            .join(users, "user_id", "inner"))


def _merged_profile(cells: DataFrame, key: str) -> DataFrame:
    """The `user_id` or `publisher` profile from the cells of several batches.

    Sums are added up where the cells are stored. Only the pairs of a user and a publisher,
    which may come again in later batches, are shuffled to be counted once.
    """
    count = {"user_id": "user_unique_publishers_cnt", "publisher": "publisher_unique_users_cnt"}[key]
    pairs = cells.select("user_id", "publisher").repartition("user_id").distinct()
    return (profiles_from_cells(cells, key).drop(count)
            .join(pairs.groupBy(key).agg(F.count(F.lit(1)).alias(count)), key))


def stream_user_profiles(spark: SparkSession, landing: str, users: DataFrame, out: str, state: str,
                         files_per_batch: int | None = None,
                         stop_after_batches: int | None = None) -> DataFrame:
    """Per-user profiles, recomputed for the user buckets each batch touches."""
    cells_path = f"{state}/cells"
    known = clean_users(users).persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        cells = _batch_cells(batch, known).withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int"))
        write_delta(cells, cells_path, batch_id, ["bucket"])
        history = read_deltas(spark, cells_path, CELL_SCHEMA + ", bucket int")
        buckets = _touched(history.where(F.col("batch") == batch_id), "bucket")
        if not buckets:
            return
        profile = _merged_profile(history.where(F.col("bucket").isin(buckets)), "user_id").withColumn(
            "bucket", F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int"))
        rewrite_partitions(profile, out, "bucket")

    run_stream(spark, landing, f"{state}/checkpoint", handle, files_per_batch, stop_after_batches)
    return _read_output(spark, out, ["user_id", *schemas.USER_PROFILE],
                        "user_id bigint, " + ", ".join(
                            f"{c} {'bigint' if c.endswith('cnt') else 'double'}"
                            for c in schemas.USER_PROFILE))


def stream_publisher_profiles(spark: SparkSession, landing: str, users: DataFrame, out: str,
                              state: str, files_per_batch: int | None = None,
                              stop_after_batches: int | None = None) -> DataFrame:
    """Per-publisher profiles, recomputed for the publisher buckets each batch touches."""
    cells_path = f"{state}/cells"
    known = clean_users(users).persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        cells = _batch_cells(batch, known).withColumn("bucket", _bucket("publisher"))
        write_delta(cells, cells_path, batch_id, ["bucket"])
        history = read_deltas(spark, cells_path, CELL_SCHEMA + ", bucket int")
        buckets = _touched(history.where(F.col("batch") == batch_id), "bucket")
        if not buckets:
            return
        profile = _merged_profile(history.where(F.col("bucket").isin(buckets)), "publisher").withColumn("bucket", _bucket("publisher"))
        rewrite_partitions(profile, out, "bucket")

    run_stream(spark, landing, f"{state}/checkpoint", handle, files_per_batch, stop_after_batches)
    return _read_output(spark, out, ["publisher", *schemas.PUBLISHER_PROFILE],
                        "publisher bigint, " + ", ".join(
                            f"{c} {'bigint' if c.endswith('cnt') else 'double'}"
                            for c in schemas.PUBLISHER_PROFILE))


# Campaign delivery ---------------------------------------------------------------------------

def stream_campaign_delivery(spark: SparkSession, landing: str, campaigns: DataFrame, out: str,
                             state: str, files_per_batch: int | None = None,
                             stop_after_batches: int | None = None) -> DataFrame:
    """Delivered reach per campaign, updated for the campaigns each batch touches.

    Each batch's qualifying impressions are counted per (campaign, listed
    user); a campaign's shares come from those counts summed over batches.
    The first batch writes every campaign, so campaigns never reached show 0.
    """
    exposures_path = f"{state}/exposures"
    exposure_schema = "campaign_id bigint, user_id bigint, k bigint, bucket int"
    parsed = valid_campaigns(campaigns)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Kept by user in as many partitions as a join makes, so that no batch shuffles the audiences again.
    members = parsed.select(
        "campaign_id", F.explode(F.array_distinct("user_id_list")).alias("user_id"),
        F.array_distinct("publisher_ids").alias("_pubs"), F.col("hour_start").alias("_s"),
        F.col("hour_end").alias("_e"), F.col("cpm").alias("_bid")).repartition(parts, "user_id").persist()
    sizes = parsed.select(
        "campaign_id", F.size(F.array_distinct("user_id_list")).cast("bigint").alias("n_audience"),
        _bucket("campaign_id").alias("bucket")).persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        hits = (batch.where(F.col("cpm").isNotNull()).join(members, "user_id", "inner")
                .where(F.array_contains(F.col("_pubs"), F.col("publisher"))
                       & (F.col("hour") >= F.col("_s")) & (F.col("hour") <= F.col("_e"))
                       & (F.col("cpm") <= F.col("_bid")))
                .groupBy("campaign_id", "user_id").agg(F.count(F.lit(1)).alias("k"))
                .withColumn("bucket", _bucket("campaign_id")))
        write_delta(hits, exposures_path, batch_id, ["bucket"])
        history = read_deltas(spark, exposures_path, exposure_schema)
        buckets = (_touched(sizes, "bucket") if batch_id == 0
                   else _touched(history.where(F.col("batch") == batch_id), "bucket"))
        if not buckets:
            return
        per_user = (history.where(F.col("bucket").isin(buckets))
                    .groupBy("campaign_id", "user_id").agg(F.sum("k").alias("k")))
        reached = per_user.groupBy("campaign_id").agg(
            *[F.count(F.when(F.col("k") >= i, 1)).alias(f"_r{i}") for i in (1, 2, 3)])
        shares = (sizes.where(F.col("bucket").isin(buckets)).join(reached, "campaign_id", "left")
                  .select("campaign_id", "n_audience", "bucket",
                          *[(F.coalesce(F.col(f"_r{i}"), F.lit(0)) / F.col("n_audience")).alias(n)
                            for i, n in ((1, "at_least_one"), (2, "at_least_two"), (3, "at_least_three"))]))
        rewrite_partitions(shares, out, "bucket")

    run_stream(spark, landing, f"{state}/checkpoint", handle, files_per_batch, stop_after_batches)
    return _read_output(spark, out, ["campaign_id", "n_audience", *schemas.TARGETS],
                        "campaign_id bigint, n_audience bigint, at_least_one double, "
                        "at_least_two double, at_least_three double")
