"""Cleaning rules shared by every job.

* Impressions: double-logged rows (equal in all five columns) count once.
* Users: exact repeats count once; an id that still has differing rows is
  conflicting and is dropped (and can be quarantined).
* Campaigns: the packed publisher and audience lists are parsed; a campaign is
  usable when both lists parse.
* Answers and forecasts: exact repeats count once; forecast NaN becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachcast.functions.lists import list_problem, parse_id_list
from reachcast.functions.transforms import nan_to_null
from reachcast.schemas import TARGETS


def distinct_impressions(impressions: DataFrame) -> DataFrame:
    """One row per distinct impression row (null cpm equal to null cpm).

    The shuffle is keyed on all five columns, so a hot publisher or user is
    spread over many tasks, and map-side partial deduplication runs first.
    """
    return impressions.distinct()


def _consistent_ids(users: DataFrame) -> DataFrame:
    """Per user_id, whether all its records agree, in one hash aggregation.

    A field agrees when it is null on every record, or never null with equal
    minimum and maximum; the records are all equal exactly when every field
    agrees. Partial aggregation runs before the shuffle on user_id.
    """
    rows = F.count(F.lit(1))
    agree = [((F.count(c) == 0) | ((F.count(c) == rows) & (F.min(c) == F.max(c))))
             for c in ("sex", "age", "city_id")]
    return (users.groupBy("user_id")
            .agg((agree[0] & agree[1] & agree[2]).alias("consistent"),
                 F.min("sex").alias("sex"), F.min("age").alias("age"),
                 F.min("city_id").alias("city_id")))


def clean_users(users: DataFrame) -> DataFrame:
    """One row per user_id whose records all agree (nulls count as values)."""
    return (_consistent_ids(users).where("consistent")
            .select("user_id", "sex", "age", "city_id"))


def conflicting_users(users: DataFrame) -> DataFrame:
    """All distinct records of the user ids whose records disagree."""
    bad = _consistent_ids(users).where(~F.col("consistent")).select("user_id")
    return users.join(bad, "user_id", "left_semi").distinct()


def parsed_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaigns with `publisher_ids` and `user_id_list` arrays and list problems."""
    return (campaigns
            .withColumn("publishers_problem", list_problem("publishers"))
            .withColumn("user_ids_problem", list_problem("user_ids"))
            .withColumn("publisher_ids", parse_id_list("publishers"))
            .withColumn("user_id_list", parse_id_list("user_ids")))


def valid_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaigns whose publisher and audience lists both parse."""
    return (parsed_campaigns(campaigns)
            .where(F.col("publishers_problem").isNull() & F.col("user_ids_problem").isNull())
            .drop("publishers_problem", "user_ids_problem"))


def distinct_answers(answers: DataFrame) -> DataFrame:
    return answers.distinct()


def clean_forecasts(forecasts: DataFrame) -> DataFrame:
    """Distinct forecast rows with NaN made null."""
    return (forecasts.distinct()
            .select("run_id", "campaign_id", *[nan_to_null(t).alias(t) for t in TARGETS]))


def distinct_scores(model_scores: DataFrame) -> DataFrame:
    return model_scores.distinct()
