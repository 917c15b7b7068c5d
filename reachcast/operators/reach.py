"""Observed reach of campaigns in the impression log, and audience checks.

Observed reach joins each campaign's distinct audience to the log on user_id.
The log is first reduced to one row per (user_id, publisher, hour) with the
sorted prices of its distinct impressions, so a heavy user contributes a few
thousand rows per campaign at most rather than every impression, and AQE's
skew handling can split a hot user's rows across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachcast.functions.lists import list_problem, list_size
from reachcast.operators.ordering import with_positions
from reachcast.sources.clean import clean_users, distinct_impressions, parsed_campaigns, valid_campaigns


def distinct_audience(campaigns: DataFrame) -> DataFrame:
    """(campaign_id, user_id) for each distinct listed id of each usable campaign."""
    return valid_campaigns(campaigns).select(
        "campaign_id", F.explode(F.array_distinct("user_id_list")).alias("user_id"))


def exposure_cells(impressions: DataFrame) -> DataFrame:
    """Per (user_id, publisher, hour): prices of the distinct priced impressions."""
    return (distinct_impressions(impressions).where(F.col("cpm").isNotNull())
            .groupBy("user_id", "publisher", "hour")
            .agg(F.collect_list("cpm").alias("cpms")))


def listed_exposures(campaigns: DataFrame, impressions: DataFrame) -> DataFrame:
    """Exposure cells of each campaign's listed users on its publishers in its hours.

    Columns: campaign_id, user_id, publisher, cpms and the campaign's own price `_bid`.
    """
    parsed = valid_campaigns(campaigns)
    members = parsed.select(
        "campaign_id", F.explode(F.array_distinct("user_id_list")).alias("user_id"),
        F.array_distinct("publisher_ids").alias("_pubs"),
        F.col("hour_start").alias("_s"), F.col("hour_end").alias("_e"),
        F.col("cpm").alias("_bid"))
    cells = exposure_cells(impressions)
    return (members.join(cells, "user_id", "inner")
            .where(F.array_contains(F.col("_pubs"), F.col("publisher"))
                   & (F.col("hour") >= F.col("_s")) & (F.col("hour") <= F.col("_e")))
            .select("campaign_id", "user_id", "publisher", "cpms", "_bid"))


def campaign_exposures(campaigns: DataFrame, impressions: DataFrame) -> DataFrame:
    """Per campaign and distinct listed user: k = qualifying distinct impressions.

    An impression qualifies when its publisher is listed, hour_start <= hour
    <= hour_end and its price is known and at most the campaign's price.
    """
    hits = listed_exposures(campaigns, impressions).select(
        "campaign_id", "user_id", F.size(F.filter("cpms", lambda c: c <= F.col("_bid"))).alias("_k"))
    return hits.groupBy("campaign_id", "user_id").agg(F.sum("_k").alias("k"))


def campaign_observed_reach(campaigns: DataFrame, impressions: DataFrame) -> DataFrame:
    """Share of each campaign's distinct audience reached at least 1, 2 and 3 times."""
    sizes = valid_campaigns(campaigns).select(
        "campaign_id", F.size(F.array_distinct("user_id_list")).cast("bigint").alias("n_audience"))
    reached = (campaign_exposures(campaigns, impressions).groupBy("campaign_id")
               .agg(*[F.count(F.when(F.col("k") >= i, 1)).alias(f"_r{i}") for i in (1, 2, 3)]))
    out = sizes.join(reached, "campaign_id", "left")
    return out.select(
        "campaign_id", "n_audience",
        *[(F.coalesce(F.col(f"_r{i}"), F.lit(0)) / F.col("n_audience")).alias(name)
          for i, name in ((1, "at_least_one"), (2, "at_least_two"), (3, "at_least_three"))])


def campaign_publisher_contribution(campaigns: DataFrame, impressions: DataFrame) -> DataFrame:
    """Per campaign and listed publisher: users reached there, and reached nowhere else.

    Each reached user keeps the set of publishers that reached them, which is at
    most the campaign's list. Publishers that reached nobody count zero.
    """
    reached = (listed_exposures(campaigns, impressions)
               .where(F.array_min("cpms") <= F.col("_bid"))
               .groupBy("campaign_id", "user_id").agg(F.collect_set("publisher").alias("_on"))
               .select("campaign_id", F.explode("_on").alias("publisher"),
                       (F.size("_on") == 1).alias("_only"))
               .groupBy("campaign_id", "publisher")
               .agg(F.count(F.lit(1)).alias("_n"), F.count_if("_only").alias("_n_only")))
    listed = valid_campaigns(campaigns).select(
        "campaign_id", F.explode(F.array_distinct("publisher_ids")).alias("publisher"))
    return (listed.join(reached, ["campaign_id", "publisher"], "left")
            .select("campaign_id", "publisher", F.coalesce("_n", F.lit(0)).alias("n_reached"),
                    F.coalesce("_n_only", F.lit(0)).alias("n_only_here")))


def campaign_bid_for_reach(campaigns: DataFrame, impressions: DataFrame) -> DataFrame:
    """The lowest bids that reach half, nine tenths and all of each reachable audience.

    A listed user costs the lowest price of their impressions on the campaign's
    publishers in its hours. Users are counted per price first, so the running
    count goes over a campaign's distinct prices, not over its audience.
    """
    prices = (listed_exposures(campaigns, impressions)
              .select("campaign_id", "user_id", F.array_min("cpms").alias("price"))
              .groupBy("campaign_id", "user_id").agg(F.min("price").alias("price"))
              .where(~F.isnan("price"))
              .groupBy("campaign_id", "price").agg(F.count(F.lit(1)).alias("n")))
    campaign = Window.partitionBy("campaign_id")
    counted = prices.select(
        "campaign_id", "price", F.sum("n").over(campaign).alias("_all"),
        F.sum("n").over(campaign.orderBy("price")).alias("_upto"))
    bids = counted.groupBy("campaign_id").agg(
        F.first("_all").alias("_n"),
        F.min(F.when(2 * F.col("_upto") >= F.col("_all"), F.col("price"))).alias("bid_for_half"),
        F.min(F.when(10 * F.col("_upto") >= 9 * F.col("_all"), F.col("price"))).alias("bid_for_nine_tenths"),
        F.max("price").alias("bid_for_all"))
    sizes = valid_campaigns(campaigns).select(
        "campaign_id", F.size(F.array_distinct("user_id_list")).cast("bigint").alias("n_audience"))
    return (sizes.join(bids, "campaign_id", "left")
            .select("campaign_id", "n_audience", F.coalesce("_n", F.lit(0)).alias("n_reachable"),
                    "bid_for_half", "bid_for_nine_tenths", "bid_for_all"))


def campaign_audience_coverage(campaigns: DataFrame, impressions: DataFrame,
                               users: DataFrame) -> DataFrame:
    """Per campaign whose audience list parses: entries, distinct, known and seen ids."""
    parsed = parsed_campaigns(campaigns).where(F.col("user_ids_problem").isNull())
    seen = impressions.select("user_id").distinct().withColumn("_seen", F.lit(True))
    known = (clean_users(users).select("user_id").join(seen, "user_id", "left")
             .select("user_id", F.lit(True).alias("_known"),
                     F.coalesce("_seen", F.lit(False)).alias("_hist")))
    listed = parsed.select("campaign_id", F.explode(F.array_distinct("user_id_list")).alias("user_id"))
    per_campaign = (listed.join(known, "user_id", "left")
                    .groupBy("campaign_id")
                    .agg(F.count(F.lit(1)).alias("n_distinct"),
                         F.count("_known").alias("n_known"),
                         F.count(F.when(F.col("_hist"), 1)).alias("n_with_history")))
    return (parsed.select("campaign_id", F.size("user_id_list").cast("bigint").alias("n_entries"))
            .join(per_campaign, "campaign_id", "inner")
            .select("campaign_id", "n_entries", "n_distinct", "n_known", "n_with_history",
                    (F.col("n_known") / F.col("n_distinct")).alias("known_share")))


def campaign_list_validation(campaigns: DataFrame) -> DataFrame:
    """One row per campaign and problem with its lists or dates."""
    pub = list_problem("publishers")
    usr = list_problem("user_ids")
    problems = F.array(
        F.when(pub.isNotNull(), F.concat(F.lit("publishers_"), pub)),
        F.when(usr.isNotNull(), F.concat(F.lit("user_ids_"), usr)),
        F.when(usr.isNull() & (list_size("user_ids") != F.col("audience_size")),
               F.lit("size_mismatch")),
        F.when(F.col("hour_end") < F.col("hour_start"), F.lit("negative_duration")))
    return (campaigns.select("campaign_id", F.explode(F.filter(problems, lambda p: p.isNotNull()))
                             .alias("problem")))


def campaign_positions(campaigns: DataFrame) -> DataFrame:
    """Position 0..n-1 of each campaign in campaign_id order."""
    return with_positions(campaigns.select("campaign_id"), ["campaign_id"], "position")
