"""Table schemas, target names and the fixed model feature order."""

from __future__ import annotations

from pyspark.sql import types as T

IMPRESSIONS = T.StructType([
    T.StructField("hour", T.LongType()),
    T.StructField("cpm", T.DoubleType()),
    T.StructField("publisher", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("sex", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("city_id", T.IntegerType()),
])

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("cpm", T.DoubleType()),
    T.StructField("hour_start", T.LongType()),
    T.StructField("hour_end", T.LongType()),
    T.StructField("publishers", T.StringType()),
    T.StructField("audience_size", T.LongType()),
    T.StructField("user_ids", T.StringType()),
])

ANSWERS = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("at_least_one", T.DoubleType()),
    T.StructField("at_least_two", T.DoubleType()),
    T.StructField("at_least_three", T.DoubleType()),
])

FORECASTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("at_least_one", T.DoubleType()),
    T.StructField("at_least_two", T.DoubleType()),
    T.StructField("at_least_three", T.DoubleType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("member", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

CAMPAIGN_PLANS = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("planned_at", T.TimestampNTZType()),
])

TABLES = {
    "impressions": IMPRESSIONS,
    "users": USERS,
    "campaigns": CAMPAIGNS,
    "answers": ANSWERS,
    "forecasts": FORECASTS,
    "model_scores": MODEL_SCORES,
    "campaign_plans": CAMPAIGN_PLANS,
}

# The three reach targets, in the order forecasts and labels list them.
TARGETS = ["at_least_one", "at_least_two", "at_least_three"]

# Hour 0 of the integer hour axis.
HOUR_ZERO = "2026-03-02 00:00:00"

# Demographic columns averaged over a campaign's audience.
DEMOGRAPHICS = ["sex", "age", "city_id"]

# Per-user profile columns, in output order.
USER_PROFILE = [
    "user_mean_cpm", "user_mean_is_weekend", "user_mean_time",
    "user_mean_time_harmonic_0", "user_mean_time_harmonic_1",
    "user_mean_publisher", "user_unique_publishers_cnt",
]

# Per-publisher profile columns, in output order.
PUBLISHER_PROFILE = [
    "publisher_mean_time", "publisher_mean_time_harmonic_0",
    "publisher_mean_time_harmonic_1", "publisher_mean_is_weekend",
    "publisher_mean_cpm", "publisher_mean_user_id", "publisher_mean_sex",
    "publisher_mean_age", "publisher_mean_city_id", "publisher_unique_users_cnt",
]

# Calendar features of a campaign, in model order.
CALENDAR = [
    "duration", "publishers_size",
    "time_start", "time_end", "day_of_week_start", "day_of_week_end",
    "day_start_is_weekend", "day_end_is_weekend",
    "time_start_harmonic_0", "time_start_harmonic_1",
    "time_end_harmonic_0", "time_end_harmonic_1",
    "cpm", "hour_start", "hour_end", "audience_size",
]

# The 36 model features, in the fixed order models are trained and saved with.
FEATURES = CALENDAR + DEMOGRAPHICS + USER_PROFILE + PUBLISHER_PROFILE
