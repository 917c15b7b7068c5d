"""Hand-worked fixture: a few made-up rows whose results are worked out by hand.

User 3 has no history; user 9 is not in `users`, so its impression is dropped
before profiles are built and publisher 3 gets no profile; campaign 2 repeats
ids in both lists.
"""

import math

import pytest
from pyspark.sql import functions as F

from reachcast import schemas
from reachcast.operators.features import campaign_features
from reachcast.operators.profiles import publisher_profiles, user_profiles

T0 = "2026-03-02 00:00:00"


@pytest.fixture(scope="module")
def tables(spark):
    users = spark.createDataFrame([(1, 1, 20, 10), (2, 2, 30, 20), (3, 1, 40, 30)], schemas.USERS)
    hist = spark.createDataFrame(
        [(0, 10.0, 1, 1), (6, 20.0, 1, 1), (126, 60.0, 2, 1), (120, 40.0, 2, 2), (12, 99.0, 3, 9)],
        "hour bigint, cpm double, publisher bigint, user_id bigint"
    ).withColumn("received_at", F.lit(T0).cast("timestamp_ntz"))
    camps = spark.createDataFrame(
        [(0, 50.0, 6, 126, "1,2", 3, "1,2,3"), (1, 20.0, 167, 168, "3", 2, "3,9"),
         (2, 80.0, 30, 30, "2,2,1", 3, "1,1,2")], schemas.CAMPAIGNS)
    return users, hist, camps


def approx(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_user_profiles(tables):
    users, hist, _ = tables
    rows = {r["user_id"]: r for r in user_profiles(hist, users).collect()}
    assert set(rows) == {1, 2}
    u1 = rows[1]
    assert approx(u1["user_mean_cpm"], 30) and approx(u1["user_mean_is_weekend"], 1 / 3)
    assert approx(u1["user_mean_time"], 4) and approx(u1["user_mean_time_harmonic_0"], 1 / 3)
    assert approx(u1["user_mean_time_harmonic_1"], 2 / 3) and approx(u1["user_mean_publisher"], 4 / 3)
    assert u1["user_unique_publishers_cnt"] == 2
    u2 = rows[2]
    assert approx(u2["user_mean_cpm"], 40) and approx(u2["user_mean_is_weekend"], 1)
    assert u2["user_unique_publishers_cnt"] == 1


def test_publisher_profiles(tables):
    users, hist, _ = tables
    rows = {r["publisher"]: r for r in publisher_profiles(hist, users).collect()}
    assert set(rows) == {1, 2}
    p2 = rows[2]
    assert approx(p2["publisher_mean_time"], 3) and approx(p2["publisher_mean_cpm"], 50)
    assert approx(p2["publisher_mean_user_id"], 1.5) and approx(p2["publisher_mean_age"], 25)
    assert approx(p2["publisher_mean_is_weekend"], 1) and p2["publisher_unique_users_cnt"] == 2
    assert approx(rows[1]["publisher_mean_time_harmonic_1"], 0.5)


def test_campaign_features(tables):
    users, hist, camps = tables
    rows = {r["campaign_id"]: r for r in campaign_features(camps, hist, users).collect()}
    assert rows[0]["duration"] == 120 and rows[0]["publishers_size"] == 2
    assert approx(rows[0]["age"], 30) and approx(rows[0]["user_mean_cpm"], 35)
    assert approx(rows[0]["user_unique_publishers_cnt"], 1.5)
    assert approx(rows[0]["publisher_mean_cpm"], 32.5) and approx(rows[0]["publisher_unique_users_cnt"], 1.5)
    # Only unknown or history-less users and an unprofiled publisher: nulls, never zero.
    assert rows[1]["duration"] == 1 and approx(rows[1]["age"], 40)
    assert rows[1]["user_mean_cpm"] is None and rows[1]["publisher_mean_cpm"] is None
    assert rows[2]["duration"] == 0 and rows[2]["publishers_size"] == 3
    assert approx(rows[2]["age"], 70 / 3) and approx(rows[2]["user_mean_cpm"], 100 / 3)
    assert approx(rows[2]["publisher_mean_cpm"], 115 / 3)
    assert approx(rows[2]["publisher_unique_users_cnt"], 5 / 3)
    assert list(campaign_features(camps, hist, users).columns) == ["campaign_id", *schemas.FEATURES]
