"""The log replayed with other plans: later starts, and campaigns that compete.

Cells of the log meet the campaigns that list their user, and those on other
publishers or above the bid are dropped in the same step, before any further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachcast.sources.clean import distinct_impressions, valid_campaigns


def _priced(column: str):
    return F.col(column).isNotNull() & ~F.isnan(column)


def _audience_sizes(campaigns: DataFrame) -> DataFrame:
    return valid_campaigns(campaigns).select(
        "campaign_id", F.size(F.array_distinct("user_id_list")).cast("bigint").alias("n_audience"))


def affordable(campaigns: DataFrame, cells: DataFrame) -> DataFrame:
    """`cells` of the log beside each campaign that lists their user and publisher and bids their price, at any hour.

    Adds campaign_id and the campaign's `bid`, `first_hour` and `last_hour`.
    """
    members = valid_campaigns(campaigns).where(_priced("cpm")).select(
        "campaign_id", F.explode(F.array_distinct("user_id_list")).alias("user_id"),
        F.array_distinct("publisher_ids").alias("publishers"), F.col("cpm").alias("bid"),
        F.col("hour_start").alias("first_hour"), F.col("hour_end").alias("last_hour"))
    return (cells.join(members, "user_id")
            .where(F.array_contains("publishers", F.col("publisher")) & (F.col("cpm") <= F.col("bid")))
            .drop("publishers"))


def best_campaign_start(campaigns: DataFrame, impressions: DataFrame) -> DataFrame:
    """The start hour at which each campaign would have reached most of its audience.

    An impression at hour h reaches its user for every start from h - duration
    to h. Where two impressions of a user overlap, the later one counts only from
    the hour after the earlier one, so that a user counts once per start. The
    reach by start is then a running sum of users gained and lost, over at most
    two rows per hour of the log. Starts before the log begins are not tried.
    """
    earliest = F.lit(impressions.agg(F.min("hour")).first()[0]).cast("bigint")
    cells = impressions.where(_priced("cpm")).groupBy("user_id", "publisher", "hour").agg(F.min("cpm").alias("cpm"))
    seen = (affordable(campaigns, cells).where("last_hour >= first_hour")
            .select("campaign_id", "user_id", "hour", "first_hour", "last_hour").distinct())
    previous = F.lag("hour").over(Window.partitionBy("campaign_id", "user_id").orderBy("hour"))
    gained = F.greatest(F.col("hour") - F.col("last_hour") + F.col("first_hour"), previous + 1, earliest)
    # A user is reached as planned by the first of their impressions in the planned hours.
    planned = (F.col("hour").between(F.col("first_hour"), F.col("last_hour"))
               & (previous.isNull() | (previous < F.col("first_hour"))))
    changes = (seen.select("campaign_id", "hour", gained.alias("gained"), planned.cast("int").alias("planned"))
               .select("campaign_id", "planned", F.inline(F.array(
                   F.struct(F.col("gained").alias("start"), F.lit(1).alias("users")),
                   F.struct((F.col("hour") + 1).alias("start"), F.lit(-1).alias("users")))))
               .groupBy("campaign_id", "start")
               .agg(F.sum("users").alias("users"), F.sum(F.when(F.col("users") > 0, F.col("planned"))).alias("planned")))
    upto = Window.partitionBy("campaign_id").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    best = (changes.withColumn("reach", F.sum("users").over(upto)).groupBy("campaign_id")
            .agg(F.sum("planned").alias("n_planned"), F.max(F.struct("reach", (-F.col("start")).alias("earlier"))).alias("best")))
    return _audience_sizes(campaigns).join(best, "campaign_id", "left").select(
        "campaign_id", "n_audience", F.coalesce("n_planned", F.lit(0)).alias("n_planned"),
        F.coalesce("best.reach", F.lit(0)).alias("n_best"), (-F.col("best.earlier")).alias("best_hour_start"))


def simulate_competing_campaigns(campaigns: DataFrame, impressions: DataFrame) -> DataFrame:
    """What each campaign wins when all bid at once for the impressions of the log.

    An impression goes to the highest bid among the campaigns that it is open to,
    or to the lowest campaign_id among equal bids. Impressions alike in user,
    publisher, hour and price go to the same campaign and are settled together.
    """
    offer = ["user_id", "publisher", "hour", "cpm"]
    cells = distinct_impressions(impressions).where(_priced("cpm")).groupBy(*offer).agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy(*offer).orderBy(F.desc("bid"), "campaign_id"))
    per_user = (affordable(campaigns, cells).where(F.col("hour").between(F.col("first_hour"), F.col("last_hour")))
                .withColumn("won", F.when(place == 1, F.col("n")).otherwise(0))
                .groupBy("campaign_id", "user_id").agg(F.sum("n").alias("n"), F.sum("won").alias("won")))
    shares = {"at_least_one": 1, "at_least_two": 2, "at_least_three": 3}
    totals = per_user.groupBy("campaign_id").agg(
        F.sum("n").alias("n_open"), F.sum("won").alias("n_won"),
        *[F.count_if(F.col("won") >= times).alias(name) for name, times in shares.items()])
    return _audience_sizes(campaigns).join(totals, "campaign_id", "left").select(
        "campaign_id", "n_audience", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_open", "n_won")],
        *[(F.coalesce(name, F.lit(0)) / F.col("n_audience")).alias(name) for name in shares])
