"""Placement reach on rows where every count is known."""

from pyspark.sql import functions as F

from reachcast.operators.placement import approx_campaign_placement_reach


def test_merged_sketches_are_not_shuffled_and_counts_hold(spark):
    """Each user sees publisher 1 in two hours; every third one sees publisher 2 as well."""
    users = spark.range(30_000).select(F.col("id").alias("user_id"))
    log = (users.select("user_id", F.lit(1).cast("bigint").alias("publisher"), F.explode(F.array(F.col("user_id") % 40, F.lit(50))).alias("hour"))
           .unionByName(users.where("user_id % 3 = 0").select("user_id", F.lit(2).cast("bigint").alias("publisher"), F.lit(60).cast("bigint").alias("hour"))))
    campaigns = spark.createDataFrame(
        [(1, "1", 0, 39), (2, "1, 2", 0, 99), (3, "2", 60, 60), (4, "1", 0, 0), (5, "1", 60, 99), (6, "1", 50, 49), (7, "x", 0, 99), (8, "3", 0, 99)],
        "campaign_id bigint, publishers string, hour_start bigint, hour_end bigint").withColumn("user_ids", F.lit("1"))
    found = approx_campaign_placement_reach(campaigns, log)
    assert "hll_" not in found._jdf.queryExecution().toString()  # sketches of 16 KB a campaign would cross a shuffle
    got = dict(found.collect())
    assert set(got) == {1, 2, 3, 4, 5, 6, 8} and got[5] == got[6] == got[8] == 0
    for campaign, exact in {1: 30_000, 2: 30_000, 3: 10_000, 4: 750}.items():
        assert abs(got[campaign] - exact) <= 0.04 * exact
