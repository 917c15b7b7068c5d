"""Approximate jobs against exact counts, and laws that hold on the sample tables."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from inputs import data_dir
from reachcast import jobs
from reachcast.plans.model import assign_folds

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def duck(root: str, sql: str) -> dict:
    con = duckdb.connect()
    for t in ("impressions", "campaigns"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return {r[0]: r[1] for r in con.execute(sql).fetchall()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_publisher_distinct_users(spark, folder):
    root = data_dir(folder)
    exact = duck(root, "SELECT publisher, count(DISTINCT user_id) FROM impressions GROUP BY 1")
    got = {r[0]: r[1] for r in jobs.approx_publisher_distinct_users(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert got[k] == v if v < 100 else abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_hourly_distinct_users(spark, folder):
    root = data_dir(folder)
    exact = duck(root, "SELECT hour, count(DISTINCT user_id) FROM impressions GROUP BY 1")
    got = {r[0]: r[1] for r in jobs.approx_hourly_distinct_users(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_campaign_placement_reach(spark, folder):
    root = data_dir(folder)
    exact = duck(root, """
        WITH c AS (SELECT campaign_id, hour_start, hour_end,
                          list_transform(string_split(publishers, ','), lambda x: trim(x)) AS pt FROM campaigns
                   WHERE publishers IS NOT NULL AND trim(publishers) <> ''),
        v AS (SELECT campaign_id, hour_start, hour_end, list_transform(pt, lambda x: TRY_CAST(x AS BIGINT)) AS pubs FROM c
              WHERE list_bool_and(list_transform(pt, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)))
        SELECT v.campaign_id, count(DISTINCT i.user_id) FROM v LEFT JOIN impressions i
          ON list_contains(v.pubs, i.publisher) AND i.hour BETWEEN v.hour_start AND v.hour_end
        GROUP BY 1""")
    got = {r[0]: r[1] for r in jobs.approx_campaign_placement_reach(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert got[k] == 0 if v == 0 else abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", FOLDERS)
def test_cpm_quantiles_within_rank_error(spark, folder):
    root = data_dir(folder)
    con = duckdb.connect()
    vals = {}
    for p, c in con.execute(f"SELECT publisher, cpm FROM read_parquet('{root}/impressions.parquet') "
                            "WHERE cpm IS NOT NULL ORDER BY publisher, cpm").fetchall():
        vals.setdefault(p, []).append(c)
    for r in jobs.cpm_quantiles_by_publisher(spark, root).collect():
        xs = vals[r["publisher"]]
        n = len(xs)
        assert r["n_priced"] == n and r["p10"] <= r["p50"] <= r["p90"]
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_folds_are_stable_and_balanced(spark):
    ids = spark.range(5000).withColumnRenamed("id", "campaign_id")
    a = {r[0]: r[1] for r in assign_folds(ids).collect()}
    b = {r[0]: r[1] for r in assign_folds(ids.repartition(7).orderBy(F.desc("campaign_id"))).collect()}
    assert a == b and set(a.values()) == {0, 1, 2, 3, 4}
    sizes = [list(a.values()).count(f) / len(a) for f in range(5)]
    assert all(0.15 <= s <= 0.25 for s in sizes)


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("sf0.01")
    base = sorted(jobs.campaign_features(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(jobs.campaign_features(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(base) == len(again)
    for x, y in zip(base, again):
        for u, v in zip(x, y):
            assert (u is None and v is None) or math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9)


def test_positions_are_dense(spark):
    root = data_dir("sf0.01")
    pos = sorted(r["position"] for r in jobs.campaign_positions(spark, root).collect())
    assert pos == list(range(len(pos)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_daily_profile_is_whole_profile(spark, folder):
    root = data_dir(folder)
    daily = jobs.publisher_daily_profiles(spark, root)
    whole = jobs.publisher_profiles(spark, root)
    last = (daily.groupBy("publisher").agg(F.max("day").alias("day"))
            .join(daily, ["publisher", "day"]).drop("day", "n_impressions", "n_users"))
    got = {r["publisher"]: r for r in last.collect()}
    want = {r["publisher"]: r for r in whole.collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for c in whole.columns:
            a, b = got[k][c], w[c]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (k, c)
    # Running distinct users never fall from one day to the next.
    from pyspark.sql import Window
    w = Window.partitionBy("publisher").orderBy("day")
    prev = daily.withColumn("_prev", F.lag("publisher_unique_users_cnt").over(w))
    drops = prev.where(F.col("publisher_unique_users_cnt") < F.col("_prev")).count()
    assert drops == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_daily_user_profile_is_whole_profile(spark, folder):
    root = data_dir(folder)
    daily = jobs.user_daily_profiles(spark, root)
    whole = jobs.user_profiles(spark, root)
    last = (daily.groupBy("user_id").agg(F.max("day").alias("day"))
            .join(daily, ["user_id", "day"]).drop("day", "n_impressions", "n_publishers"))
    got = {r["user_id"]: r for r in last.collect()}
    want = {r["user_id"]: r for r in whole.collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for c in whole.columns:
            a, b = got[k][c], w[c]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (k, c)
