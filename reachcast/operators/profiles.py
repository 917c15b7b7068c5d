"""User and publisher history profiles.

Both profiles are built from one intermediate: per (user_id, publisher) cell,
the impression count and the sums of every averaged quantity over the
distinct impressions of that cell. The log is reduced to cells before it
meets `users`, so the join and both profile aggregations run over at most
users x publishers rows rather than over impressions, and a hot user or hot
publisher is never a single oversized join key. Weighted means over cells
equal impression-weighted means over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachcast.functions.time import (CYCLIC, day_number, day_of_week, harmonics, hour_of_day,
                                      is_weekend)
from reachcast.sources.clean import clean_users, distinct_impressions


def impression_time_features(impressions: DataFrame, mode: str = CYCLIC) -> DataFrame:
    """Hour of day, day of week, weekend flag and daily harmonics per impression."""
    h0, h1 = harmonics("hour", mode)
    return impressions.select(
        "hour", "publisher", "user_id",
        hour_of_day("hour").alias("time"),
        day_of_week("hour").alias("day_of_week"),
        is_weekend("hour").alias("is_weekend"),
        h0.alias("time_harmonic_0"),
        h1.alias("time_harmonic_1"),
    )


def history_cells(impressions: DataFrame, mode: str = CYCLIC, by_day: bool = False) -> DataFrame:
    """Per (user_id, publisher), or per day too: counts and sums over distinct impressions.

    The log is dealt out by user first. That serves the removal of repeats, the sums and a
    join with `users` alike, so the log is shuffled once and the cells not at all.
    """
    h0, h1 = harmonics("hour", mode)
    keys = [F.col("user_id"), F.col("publisher")] + ([day_number("hour").alias("day")] if by_day else [])
    return (distinct_impressions(impressions.repartition("user_id"))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("cpm").alias("cpm_sum"),
                 F.count("cpm").alias("cpm_n"),
                 F.sum(hour_of_day("hour")).alias("time_sum"),
                 F.sum(is_weekend("hour")).alias("weekend_sum"),
                 F.sum(h0).alias("h0_sum"),
                 F.sum(h1).alias("h1_sum")))


def known_cells(impressions: DataFrame, users: DataFrame, mode: str = CYCLIC) -> DataFrame:
    """History cells of known users, with the user's demographics."""
    return history_cells(impressions, mode).join(clean_users(users), "user_id", "inner")


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def profiles_from_cells(cells: DataFrame, key: str) -> DataFrame:
    """Aggregate known cells into the `user_id` or `publisher` profile."""
    n = F.sum("n")
    if key == "user_id":
        return cells.groupBy("user_id").agg(
            _ratio(F.sum("cpm_sum"), F.sum("cpm_n")).alias("user_mean_cpm"),
            _ratio(F.sum("weekend_sum"), n).alias("user_mean_is_weekend"),
            _ratio(F.sum("time_sum"), n).alias("user_mean_time"),
            _ratio(F.sum("h0_sum"), n).alias("user_mean_time_harmonic_0"),
            _ratio(F.sum("h1_sum"), n).alias("user_mean_time_harmonic_1"),
            _ratio(F.sum(F.col("n") * F.col("publisher")), n).alias("user_mean_publisher"),
            F.count(F.lit(1)).alias("user_unique_publishers_cnt"),
        )
    if key == "publisher":
        def weighted(c: str):
            return _ratio(F.sum(F.col("n") * F.col(c).cast("double")),
                          F.sum(F.when(F.col(c).isNotNull(), F.col("n"))))
        return cells.groupBy("publisher").agg(
            _ratio(F.sum("time_sum"), n).alias("publisher_mean_time"),
            _ratio(F.sum("h0_sum"), n).alias("publisher_mean_time_harmonic_0"),
            _ratio(F.sum("h1_sum"), n).alias("publisher_mean_time_harmonic_1"),
            _ratio(F.sum("weekend_sum"), n).alias("publisher_mean_is_weekend"),
            _ratio(F.sum("cpm_sum"), F.sum("cpm_n")).alias("publisher_mean_cpm"),
            weighted("user_id").alias("publisher_mean_user_id"),
            weighted("sex").alias("publisher_mean_sex"),
            weighted("age").alias("publisher_mean_age"),
            weighted("city_id").alias("publisher_mean_city_id"),
            F.count(F.lit(1)).alias("publisher_unique_users_cnt"),
        )
    raise ValueError(f"unknown profile key {key!r}")


def user_profiles(impressions: DataFrame, users: DataFrame, mode: str = CYCLIC) -> DataFrame:
    """One row per known user with at least one impression."""
    return profiles_from_cells(known_cells(impressions, users, mode), "user_id")


def publisher_profiles(impressions: DataFrame, users: DataFrame, mode: str = CYCLIC) -> DataFrame:
    """One row per publisher with an impression of a known user."""
    return profiles_from_cells(known_cells(impressions, users, mode), "publisher")


def users_with_profile(impressions: DataFrame, users: DataFrame, mode: str = CYCLIC) -> DataFrame:
    """Every usable user with demographics; the profile is null without history."""
    return clean_users(users).join(user_profiles(impressions, users, mode), "user_id", "left")


def impressions_with_users(impressions: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct impressions of known users with the viewer's demographics.

    The join runs at impression grain, so AQE's skew-join splitting guards
    against one user holding a large share of the log.
    """
    return (distinct_impressions(impressions)
            .join(clean_users(users), "user_id", "inner")
            .select("hour", "cpm", "publisher", "user_id", "received_at", "sex", "age", "city_id"))


def user_distinct_publishers(impressions: DataFrame, users: DataFrame) -> DataFrame:
    """Per known user: distinct publishers and distinct impressions."""
    return (known_cells(impressions, users).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_publishers"), F.sum("n").alias("n_impressions")))


def publisher_distinct_users(impressions: DataFrame, users: DataFrame) -> DataFrame:
    """Per publisher: distinct known users and distinct impressions of them, exact."""
    return (known_cells(impressions, users).groupBy("publisher")
            .agg(F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_impressions")))


def _running(key: str):
    """Running window over a key's days, bounded by the number of days."""
    return Window.partitionBy(key).orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)


def _daily_cells(impressions: DataFrame, users: DataFrame, mode: str) -> DataFrame:
    """Known daily cells, flagged on the first day the user met the publisher."""
    cells = (history_cells(impressions, mode, by_day=True)
             .join(clean_users(users), "user_id", "inner"))
    seen = Window.partitionBy("user_id", "publisher")
    return cells.withColumn("_first", (F.col("day") == F.min("day").over(seen)).cast("int"))


def user_daily_profiles(impressions: DataFrame, users: DataFrame,
                        mode: str = CYCLIC) -> DataFrame:
    """Per known user and day with traffic: the user profile over all history through that day.

    The user-side twin of `publisher_daily_profiles`: that day's impressions
    and publishers, and every user profile column over the days up to and
    including it. The last day's row equals the whole-log user profile.
    """
    daily = _daily_cells(impressions, users, mode).groupBy("user_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("n", "cpm_sum", "cpm_n", "time_sum", "weekend_sum",
                                      "h0_sum", "h1_sum")],
        F.sum(F.col("n") * F.col("publisher")).alias("publisher_wsum"),
        F.count(F.lit(1)).alias("n_publishers"),
        F.sum("_first").alias("_new_publishers"))
    upto = _running("user_id")

    def run(c: str):
        return F.sum(c).over(upto)

    return daily.select(
        "user_id", "day", F.col("n").alias("n_impressions"), "n_publishers",
        _ratio(run("cpm_sum"), run("cpm_n")).alias("user_mean_cpm"),
        _ratio(run("weekend_sum"), run("n")).alias("user_mean_is_weekend"),
        _ratio(run("time_sum"), run("n")).alias("user_mean_time"),
        _ratio(run("h0_sum"), run("n")).alias("user_mean_time_harmonic_0"),
        _ratio(run("h1_sum"), run("n")).alias("user_mean_time_harmonic_1"),
        _ratio(run("publisher_wsum"), run("n")).alias("user_mean_publisher"),
        run("_new_publishers").alias("user_unique_publishers_cnt"),
    )


def publisher_daily_profiles(impressions: DataFrame, users: DataFrame,
                             mode: str = CYCLIC) -> DataFrame:
    """Per publisher and day with traffic: the profile over all history through that day.

    One row per (publisher, day) on which the publisher has a distinct
    impression of a known user: that day's impressions and users, and every
    publisher profile column computed over the days up to and including it,
    so a campaign's features can be cut at its start day without refitting
    the whole profile. The last day's row equals the whole-log profile.

    Daily sums are additive, so the running profile is a running sum over a
    publisher's days (a window bounded by the number of days, whatever the
    publisher's traffic). A user counts toward the running distinct users
    from the first day they were seen on that publisher; that day is found
    per (user, publisher) over at most one row per day.
    """
    cells = _daily_cells(impressions, users, mode)
    viewer = ["user_id", "sex", "age", "city_id"]
    plain = ["n", "cpm_sum", "cpm_n", "time_sum", "weekend_sum", "h0_sum", "h1_sum"]
    daily = cells.groupBy("publisher", "day").agg(
        *[F.sum(c).alias(c) for c in plain],
        *[F.sum(F.col("n") * F.col(c).cast("double")).alias(f"{c}_wsum") for c in viewer],
        *[F.sum(F.when(F.col(c).isNotNull(), F.col("n"))).alias(f"{c}_wn") for c in viewer],
        F.count(F.lit(1)).alias("n_users"),
        F.sum("_first").alias("_new_users"))
    upto = _running("publisher")

    def run(c: str):
        return F.sum(c).over(upto)

    return daily.select(
        "publisher", "day", F.col("n").alias("n_impressions"), "n_users",
        _ratio(run("time_sum"), run("n")).alias("publisher_mean_time"),
        _ratio(run("h0_sum"), run("n")).alias("publisher_mean_time_harmonic_0"),
        _ratio(run("h1_sum"), run("n")).alias("publisher_mean_time_harmonic_1"),
        _ratio(run("weekend_sum"), run("n")).alias("publisher_mean_is_weekend"),
        _ratio(run("cpm_sum"), run("cpm_n")).alias("publisher_mean_cpm"),
        *[_ratio(run(f"{c}_wsum"), run(f"{c}_wn")).alias(f"publisher_mean_{c}") for c in viewer],
        run("_new_users").alias("publisher_unique_users_cnt"),
    )
