"""Replays of the log with other plans, on small made-up campaigns and impressions."""

import pytest

from reachcast.operators import replay
from reachcast.operators.reach import campaign_observed_reach

IMPRESSIONS = "hour long, cpm double, publisher long, user_id long, received_at string"
CAMPAIGNS = "campaign_id long, cpm double, hour_start long, hour_end long, publishers string, audience_size long, user_ids string"


@pytest.fixture(scope="module")
def log(spark):
    rows = [(10, 1.0, 1, 1), (12, 1.0, 1, 1), (12, 1.0, 1, 2), (13, 2.0, 1, 3), (13, 2.0, 1, 3), (20, 9.0, 1, 4),
            (20, None, 1, 4), (20, float("nan"), 1, 4), (21, 1.0, 2, 1)]
    return spark.createDataFrame([(*row, str(k)) for k, row in enumerate(rows)] + [(10, 1.0, 1, 1, "0")], IMPRESSIONS)


def test_best_start(spark, log):
    campaigns = spark.createDataFrame([
        (1, 5.0, 0, 1, "1", 4, "1,2,3,4,4"),        # hours 12 and 13 reach users 1, 2 and 3
        (2, 5.0, 10, 13, "1,2", 3, "1,2,3"),        # best as planned
        (3, 5.0, 9, 8, "1", 1, "1"),                # ends before it begins
        (4, None, 0, 30, "1", 1, "1"),
        (5, 5.0, 0, 50, "2", 2, "1,7")], CAMPAIGNS)  # reached from the log's first hour on
    found = {row[0]: tuple(row)[1:] for row in replay.best_campaign_start(campaigns, log).collect()}
    assert found == {1: (4, 0, 3, 12), 2: (3, 3, 3, 10), 3: (1, 0, 0, None), 4: (1, 0, 0, None), 5: (2, 1, 1, 10)}
    assert {row[4] for row in replay.best_campaign_start(campaigns, log.limit(0)).collect()} == {None}


def test_highest_bid_wins(spark, log):
    def won(*bids):
        plans = [(k, bid, 10, 20, "1", 3, "1,2,3") for k, bid in enumerate(bids)]
        campaigns = spark.createDataFrame(plans, CAMPAIGNS)
        rows = replay.simulate_competing_campaigns(campaigns, log).orderBy("campaign_id").collect()
        alone = campaign_observed_reach(campaigns, log).orderBy("campaign_id").collect()
        assert all(row[name] <= other[name] for row, other in zip(rows, alone) for name in ("at_least_one", "at_least_two", "at_least_three"))
        return [(row["n_open"], row["n_won"]) for row in rows]

    assert won(1.5, 3.0) == [(3, 0), (5, 5)]
    assert won(3.0, 3.0) == [(5, 5), (5, 0)]
    assert won(4.0, float("nan")) == [(5, 5), (0, 0)]
