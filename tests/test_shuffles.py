"""How often the jobs over the impression log shuffle it, on small made-up tables."""

import pytest

from reachcast.operators.as_planned import campaign_features_as_planned
from reachcast.operators.features import entry_means
from reachcast.operators.profiles import known_cells, profiles_from_cells
from reachcast.streaming.jobs import _batch_cells, _merged_profile

IMPRESSIONS = "hour long, cpm double, publisher long, user_id long, received_at timestamp_ntz"
CAMPAIGNS = "campaign_id long, cpm double, hour_start long, hour_end long, publishers string, audience_size long, user_ids string"


@pytest.fixture
def tables(spark):
    """Log and users, too large to broadcast as far as the planner knows."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    log = spark.sql("SELECT id % 50 AS hour, IF(id = 7, double('inf'), id % 9 + 0.5D) AS cpm, id % 3 AS publisher, id % 5 AS user_id, "
                    "timestamp_ntz'2026-03-02 00:00:00' + make_dt_interval(0, 0, id) AS received_at FROM range(200)")
    yield log, spark.createDataFrame([(k, 1, 20 + k, 3) for k in range(4)], "user_id long, sex int, age int, city_id int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles(df) -> list[str]:
    """The keys of all hash shuffles in the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning(" in line]


def test_cells_shuffle_the_log_once(tables):
    assert len(shuffles(known_cells(*tables))) == 2  # log and users
    assert len(shuffles(_batch_cells(*tables))) == 2


def test_profiles_of_several_batches_shuffle_no_sums_by_pair(tables):
    log, users = tables
    whole = known_cells(log, users)
    cells = _batch_cells(log.where("hour < 25"), users).unionByName(_batch_cells(log.where("hour >= 25"), users))
    stored = cells.localCheckpoint()
    for key in ("user_id", "publisher"):
        merged = _merged_profile(stored, key)
        assert not [keys for keys in shuffles(merged) if "user_id" in keys and "publisher" in keys]
        expected = {r[key]: r.asDict() for r in profiles_from_cells(whole, key).collect()}
        assert {r[key]: r.asDict() for r in merged.collect()} == {k: pytest.approx(r) for k, r in expected.items()}


def test_entries_are_shuffled_as_they_are(spark):
    entries = spark.sql("SELECT id % 3 AS campaign_id, IF(id = 4, NULL, id) AS age FROM range(9)")
    means = entry_means(entries, ["age"])
    assert "partial_avg" not in means._jdf.queryExecution().executedPlan().toString().split("Exchange")[1]
    assert {tuple(row) for row in means.collect()} == {(0, 3.0), (1, 4.0), (2, 5.0)}


def test_features_as_planned_use_the_log_before(spark, tables):
    campaigns = spark.createDataFrame([(1, 5.0, 0, 9, "0,1", 3, "0,2,2,4")], CAMPAIGNS)
    plans = spark.sql("SELECT 1L AS campaign_id, timestamp_ntz'2026-03-02 01:40:00' AS planned_at")
    features = campaign_features_as_planned(campaigns, plans, *tables)
    wide = [keys for keys in shuffles(features) if "user_id" in keys and "received_at" in keys]
    assert not wide  # repeats are removed where a user's rows are, not in a shuffle of their own
    row = features.first()
    log = [r for r in tables[0].distinct().collect() if r["user_id"] < 4 and r["received_at"] < row["planned_at"]]
    assert len(log) == 80

    def mean(values):
        return sum(values) / len(values)

    def of(key, value, column):
        return mean([r[column] for r in log if r[key] == value])

    assert row["user_mean_publisher"] == pytest.approx(mean([of("user_id", k, "publisher") for k in (0, 2, 2)]))
    assert row["user_mean_cpm"] == float("inf")
    assert row["user_unique_publishers_cnt"] == 3 and row["publisher_unique_users_cnt"] == 4
    assert row["publisher_mean_user_id"] == pytest.approx(mean([of("publisher", k, "user_id") for k in (0, 1)]))
