"""Runnable jobs: each reads the tables in folder `root` and returns a DataFrame.

Every function takes `(spark, root)`, where `root` holds one Parquet file per
input table (`impressions`, `users`, `campaigns`, `answers`, `forecasts`,
`model_scores`, `campaign_plans`). Jobs that also persist results (clean tables, profiles,
reports) write them under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast import schemas
from reachcast.functions.time import COMPOUNDED, CYCLIC
from reachcast.operators import (as_planned, drift, ensemble, evaluation, factors, features, histogram,
                                 labels, placement, profiles, reach, replay, traffic)
from reachcast.session import work_path
from reachcast.sources.clean import valid_campaigns
from reachcast.sources.tables import read_table, read_tables


def _t(spark: SparkSession, root: str, *names: str):
    return read_tables(spark, root, *names) if len(names) > 1 else read_table(spark, root, names[0])


def _write(spark: SparkSession, root: str, name: str, table: DataFrame) -> DataFrame:
    """Write a job's table to the working folder, replacing an earlier one, and read it back."""
    path = work_path(spark, root, name)
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Campaign features -----------------------------------------------------------

def campaign_features(spark: SparkSession, root: str) -> DataFrame:
    c, i, u = _t(spark, root, "campaigns", "impressions", "users")
    return _write(spark, root, "campaign_features", features.campaign_features(c, i, u, CYCLIC))


def campaign_features_as_planned(spark: SparkSession, root: str) -> DataFrame:
    """The 36 features from only the impressions that had arrived when each campaign was planned."""
    c, p, i, u = _t(spark, root, "campaigns", "campaign_plans", "impressions", "users")
    return _write(spark, root, "campaign_features_as_planned", as_planned.campaign_features_as_planned(c, p, i, u))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature's distribution differs between labelled campaigns and those to be forecast."""
    c, i, u, a = _t(spark, root, "campaigns", "impressions", "users", "answers")
    table = features.campaign_features(c, i, u)
    labelled = a.select("campaign_id").distinct().withColumn("training", F.lit(True))
    return drift.feature_drift(table.join(labelled, "campaign_id", "left"), F.coalesce("training", F.lit(False)))


def user_publisher_factors(spark: SparkSession, root: str) -> DataFrame:
    """Ten numbers per user and publisher whose product tells how likely the two meet."""
    i, u = _t(spark, root, "impressions", "users")
    return _write(spark, root, "user_publisher_factors", factors.user_publisher_factors(i, u))


def campaign_features_compounded(spark: SparkSession, root: str) -> DataFrame:
    c, i, u = _t(spark, root, "campaigns", "impressions", "users")
    return features.campaign_features(c, i, u, COMPOUNDED).select(
        "campaign_id", "time_start_harmonic_1", "time_end_harmonic_1", "hour_start", "hour_end",
        "user_mean_time_harmonic_1", "publisher_mean_time_harmonic_1")


def campaign_time_features(spark: SparkSession, root: str) -> DataFrame:
    return features.campaign_time_features(_t(spark, root, "campaigns"))


def campaign_list_sizes(spark: SparkSession, root: str) -> DataFrame:
    return features.campaign_list_sizes(_t(spark, root, "campaigns"))


def campaign_audience_members(spark: SparkSession, root: str) -> DataFrame:
    return features.audience_members(valid_campaigns(_t(spark, root, "campaigns")))


def campaign_publisher_members(spark: SparkSession, root: str) -> DataFrame:
    return features.publisher_members(valid_campaigns(_t(spark, root, "campaigns")))


def campaign_audience_means(spark: SparkSession, root: str) -> DataFrame:
    c, i, u = _t(spark, root, "campaigns", "impressions", "users")
    return features.campaign_audience_means(c, i, u)


def campaign_publisher_means(spark: SparkSession, root: str) -> DataFrame:
    c, i, u = _t(spark, root, "campaigns", "impressions", "users")
    return features.campaign_publisher_means(c, i, u)


def campaign_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    c, i, u = _t(spark, root, "campaigns", "impressions", "users")
    return features.feature_summary(features.campaign_features(c, i, u, CYCLIC))


# Profiles and impression views -------------------------------------------------

def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    i, u = _t(spark, root, "impressions", "users")
    return _write(spark, root, "user_profiles", profiles.user_profiles(i, u))


def publisher_profiles(spark: SparkSession, root: str) -> DataFrame:
    i, u = _t(spark, root, "impressions", "users")
    return _write(spark, root, "publisher_profiles", profiles.publisher_profiles(i, u))


def user_daily_profiles(spark: SparkSession, root: str) -> DataFrame:
    i, u = _t(spark, root, "impressions", "users")
    return profiles.user_daily_profiles(i, u)


def publisher_daily_profiles(spark: SparkSession, root: str) -> DataFrame:
    i, u = _t(spark, root, "impressions", "users")
    return profiles.publisher_daily_profiles(i, u)


def users_with_profile(spark: SparkSession, root: str) -> DataFrame:
    i, u = _t(spark, root, "impressions", "users")
    return profiles.users_with_profile(i, u)


def impressions_with_users(spark: SparkSession, root: str) -> DataFrame:
    i, u = _t(spark, root, "impressions", "users")
    return profiles.impressions_with_users(i, u)


def user_distinct_publishers(spark: SparkSession, root: str) -> DataFrame:
    i, u = _t(spark, root, "impressions", "users")
    return profiles.user_distinct_publishers(i, u)


def publisher_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    i, u = _t(spark, root, "impressions", "users")
    return profiles.publisher_distinct_users(i, u)


def impression_time_features(spark: SparkSession, root: str) -> DataFrame:
    return profiles.impression_time_features(_t(spark, root, "impressions"))


def impression_time_features_compounded(spark: SparkSession, root: str) -> DataFrame:
    from reachcast.functions.time import scaled_hour

    i = _t(spark, root, "impressions")
    return (profiles.impression_time_features(i, COMPOUNDED)
            .withColumn("scaled_hour", scaled_hour("hour", COMPOUNDED))
            .select("hour", "publisher", "user_id", "time_harmonic_0", "time_harmonic_1",
                    "scaled_hour"))


def impressions_in_hour_range(spark: SparkSession, root: str) -> DataFrame:
    return traffic.hour_range(_t(spark, root, "impressions"), hi=336, lo=168)


# Traffic -------------------------------------------------------------------------

def traffic_by_hour(spark: SparkSession, root: str) -> DataFrame:
    i, u = _t(spark, root, "impressions", "users")
    return traffic.traffic_by_hour(i, u)


def traffic_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    i, u = _t(spark, root, "impressions", "users")
    return traffic.traffic_by_weekday(i, u)


def traffic_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    i, u = _t(spark, root, "impressions", "users")
    return traffic.traffic_by_hour_of_day(i, u)


def traffic_in_hour_range(spark: SparkSession, root: str) -> DataFrame:
    i, u = _t(spark, root, "impressions", "users")
    return traffic.traffic_in_hour_range(i, u)


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return traffic.daily_active_users(_t(spark, root, "impressions"))


def top_publishers(spark: SparkSession, root: str) -> DataFrame:
    return traffic.top_publishers(_t(spark, root, "impressions"))


def publisher_hour_of_day_traffic(spark: SparkSession, root: str) -> DataFrame:
    return traffic.publisher_hour_of_day_traffic(_t(spark, root, "impressions"))


def user_frequency_histogram(spark: SparkSession, root: str) -> DataFrame:
    return traffic.user_frequency_histogram(_t(spark, root, "impressions"))


def dedupe_impressions(spark: SparkSession, root: str) -> DataFrame:
    return traffic.dedupe_report(_t(spark, root, "impressions"))


def late_impressions_report(spark: SparkSession, root: str) -> DataFrame:
    return traffic.late_impressions_report(_t(spark, root, "impressions"), schemas.HOUR_ZERO)


def publisher_cpm_summary(spark: SparkSession, root: str) -> DataFrame:
    return traffic.publisher_cpm_summary(_t(spark, root, "impressions"))


def cpm_quantiles_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    return traffic.cpm_quantiles_by_publisher(_t(spark, root, "impressions"))


def approx_publisher_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    return traffic.approx_publisher_distinct_users(_t(spark, root, "impressions"))


def approx_hourly_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    return traffic.approx_hourly_distinct_users(_t(spark, root, "impressions"))


# Reach and campaign checks --------------------------------------------------------

def campaign_observed_reach(spark: SparkSession, root: str) -> DataFrame:
    c, i = _t(spark, root, "campaigns", "impressions")
    return reach.campaign_observed_reach(c, i)


def campaign_publisher_contribution(spark: SparkSession, root: str) -> DataFrame:
    c, i = _t(spark, root, "campaigns", "impressions")
    return reach.campaign_publisher_contribution(c, i)


def campaign_bid_for_reach(spark: SparkSession, root: str) -> DataFrame:
    c, i = _t(spark, root, "campaigns", "impressions")
    return reach.campaign_bid_for_reach(c, i)


def best_campaign_start(spark: SparkSession, root: str) -> DataFrame:
    """The start hour at which each campaign would have reached most of its audience."""
    c, i = _t(spark, root, "campaigns", "impressions")
    return replay.best_campaign_start(c, i)


def simulate_competing_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """The impressions and reach each campaign keeps when all of them bid at once."""
    c, i = _t(spark, root, "campaigns", "impressions")
    return replay.simulate_competing_campaigns(c, i)


def campaign_reach_vs_forecast(spark: SparkSession, root: str) -> DataFrame:
    c, i, f, a = _t(spark, root, "campaigns", "impressions", "forecasts", "answers")
    return evaluation.reach_vs_forecast(reach.campaign_observed_reach(c, i), f, a)


def campaign_audience_coverage(spark: SparkSession, root: str) -> DataFrame:
    c, i, u = _t(spark, root, "campaigns", "impressions", "users")
    return reach.campaign_audience_coverage(c, i, u)


def approx_campaign_placement_reach(spark: SparkSession, root: str) -> DataFrame:
    c, i = _t(spark, root, "campaigns", "impressions")
    return placement.approx_campaign_placement_reach(c, i)


def campaign_positions(spark: SparkSession, root: str) -> DataFrame:
    return reach.campaign_positions(_t(spark, root, "campaigns"))


def audience_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return histogram.equal_width_histogram(_t(spark, root, "campaigns"), "audience_size",
                                           count_name="n_campaigns")


# Labels ------------------------------------------------------------------------------

def campaigns_with_answers(spark: SparkSession, root: str) -> DataFrame:
    c, a = _t(spark, root, "campaigns", "answers")
    return labels.campaigns_with_answers(c, a)


def box_cox_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.box_cox_labels(_t(spark, root, "answers"))


def log_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.log_labels(_t(spark, root, "answers"))


def label_summary(spark: SparkSession, root: str) -> DataFrame:
    return labels.label_summary(_t(spark, root, "answers"))


def label_histogram(spark: SparkSession, root: str) -> DataFrame:
    return labels.label_histogram(_t(spark, root, "answers"))


def reach_by_start_hour(spark: SparkSession, root: str) -> DataFrame:
    c, a = _t(spark, root, "campaigns", "answers")
    return labels.reach_by_start_hour(c, a)


# Forecast evaluation and ensemble scores ---------------------------------------------

def smoothed_log_error(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "forecasts", "answers")
    return evaluation.smoothed_log_error(f, a)


def evaluate_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each run's headline score; how many pairs each run and target used and skipped is written beside it."""
    f, a = _t(spark, root, "forecasts", "answers")
    _write(spark, root, "forecast_pairs", evaluation.smoothed_log_error(f, a))
    return evaluation.evaluate_forecast(f, a)


def forecast_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    f, a = _t(spark, root, "forecasts", "answers")
    return evaluation.forecast_error_metrics(f, a)


def forecast_error_by_audience_bin(spark: SparkSession, root: str) -> DataFrame:
    f, a, c = _t(spark, root, "forecasts", "answers", "campaigns")
    return evaluation.forecast_error_by_audience_bin(f, a, c)


def forecast_monotonicity_check(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.forecast_monotonicity_check(_t(spark, root, "forecasts"))


def clip_forecasts(spark: SparkSession, root: str) -> DataFrame:
    from reachcast.functions.transforms import clip_unit

    f = _t(spark, root, "forecasts").distinct()
    return f.select("run_id", "campaign_id", *[clip_unit(t).alias(t) for t in schemas.TARGETS])


def inverse_box_cox_scores(spark: SparkSession, root: str) -> DataFrame:
    return ensemble.inverse_box_cox_scores(_t(spark, root, "model_scores"))


def ensemble_predict(spark: SparkSession, root: str) -> DataFrame:
    return ensemble.ensemble_predict(_t(spark, root, "model_scores"))


def member_score_summary(spark: SparkSession, root: str) -> DataFrame:
    s, a = _t(spark, root, "model_scores", "answers")
    return ensemble.member_score_summary(s, a)


def campaign_list_validation(spark: SparkSession, root: str) -> DataFrame:
    report = reach.campaign_list_validation(_t(spark, root, "campaigns"))
    return _write(spark, root, "campaign_list_validation", report)


# Loading and export -------------------------------------------------------------------

# Forecast run written as the submission file.
SUBMISSION_RUN = "gbdt-l023"


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    from reachcast.sources.tables import table_path

    return spark.read.parquet(table_path(root, name))


def load_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate the raw log into the clean impression table and read it back."""
    from reachcast.plans import etl
    out = work_path(spark, root, "tables", "impressions")
    report = etl.load_impressions(_raw(spark, root, "impressions"), out)
    spark.createDataFrame([(report.rows_read, report.repeats_removed)], "rows_read bigint, repeats_removed bigint") \
        .write.mode("overwrite").parquet(work_path(spark, root, "reports", "impressions"))
    return etl.read_clean_impressions(spark, out)


def load_users(spark: SparkSession, root: str) -> DataFrame:
    from reachcast.plans import etl
    return etl.load_users(_raw(spark, root, "users"), work_path(spark, root, "tables", "users"),
                          work_path(spark, root, "quarantine", "users"))


def load_campaigns(spark: SparkSession, root: str) -> DataFrame:
    from reachcast.plans import etl
    return etl.load_campaigns(_raw(spark, root, "campaigns"),
                              work_path(spark, root, "tables", "campaigns"),
                              work_path(spark, root, "quarantine", "campaigns"))


def load_answers(spark: SparkSession, root: str) -> DataFrame:
    from reachcast.plans import etl
    return etl.load_answers(_raw(spark, root, "answers"), _raw(spark, root, "campaigns"),
                            work_path(spark, root, "tables", "answers"),
                            work_path(spark, root, "quarantine", "answers"))


def load_forecasts(spark: SparkSession, root: str) -> DataFrame:
    from reachcast.plans import etl
    return etl.load_forecasts(_raw(spark, root, "forecasts"),
                              work_path(spark, root, "tables", "forecasts"))


def export_forecast(spark: SparkSession, root: str) -> DataFrame:
    from reachcast.plans import etl
    return etl.export_forecast(_raw(spark, root, "forecasts"), SUBMISSION_RUN,
                               work_path(spark, root, "submission.tsv"))


def impressions_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """The log in event order (hour, then arrival and the other columns) with its rank.

    The ranked log is also written, range-partitioned by hour, so readers can
    scan it in order.
    """
    from reachcast.operators.ordering import with_positions
    order = ["hour", "received_at", "publisher", "user_id", "cpm"]
    ranked = with_positions(_t(spark, root, "impressions"), order, "rank", base=1).select(
        "rank", "hour", "cpm", "publisher", "user_id", "received_at")
    out = work_path(spark, root, "tables", "impressions_by_hour")
    ranked.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def assign_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five seeded folds over the campaigns that have labels."""
    from reachcast.plans.model import assign_folds as folds

    c, a = _t(spark, root, "campaigns", "answers")
    labelled = c.select("campaign_id").join(a.select("campaign_id"), "campaign_id", "left_semi")
    return folds(labelled, 5, 42)
