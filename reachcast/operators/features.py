"""Campaign features: calendar, audience means and publisher means.

The audience and publisher lists are exploded in two separate branches, each
joined to its profile and reduced per campaign before the branches meet on
campaign_id, so no users x publishers product is ever built. Only the id and
the list leave the campaign row when it is exploded, and partial aggregation
shrinks the joined rows before the shuffle on campaign_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachcast.functions.lists import list_size
from reachcast.functions.time import (CYCLIC, day_of_week, harmonics, hour_of_day,
                                      is_weekend, scaled_hour)
from reachcast.operators.profiles import known_cells, profiles_from_cells, users_with_profile
from reachcast.schemas import (DEMOGRAPHICS, FEATURES, PUBLISHER_PROFILE,
                               USER_PROFILE)
from reachcast.session import written_once
from reachcast.sources.clean import clean_users, valid_campaigns


def calendar_columns(mode: str = CYCLIC) -> list:
    """Calendar feature expressions over a campaign row."""
    cols = [(F.col("hour_end") - F.col("hour_start")).alias("duration")]
    for side, h in (("start", "hour_start"), ("end", "hour_end")):
        cols.append(hour_of_day(h).alias(f"time_{side}"))
    for side, h in (("start", "hour_start"), ("end", "hour_end")):
        cols.append(day_of_week(h).alias(f"day_of_week_{side}"))
    for side, h in (("start", "hour_start"), ("end", "hour_end")):
        cols.append(is_weekend(h).alias(f"day_{side}_is_weekend"))
    for side, h in (("start", "hour_start"), ("end", "hour_end")):
        h0, h1 = harmonics(h, mode)
        cols += [h0.alias(f"time_{side}_harmonic_0"), h1.alias(f"time_{side}_harmonic_1")]
    return cols


def campaign_time_features(campaigns: DataFrame, mode: str = CYCLIC) -> DataFrame:
    """Calendar features of every campaign, whatever its lists hold."""
    return campaigns.select("campaign_id", *calendar_columns(mode))


def audience_members(parsed: DataFrame) -> DataFrame:
    """One row per audience list entry: campaign_id, entry (0-based), user_id."""
    return parsed.select("campaign_id", F.posexplode("user_id_list").alias("entry", "user_id"))


def publisher_members(parsed: DataFrame) -> DataFrame:
    """One row per publisher list entry: campaign_id, entry (0-based), publisher."""
    return parsed.select("campaign_id", F.posexplode("publisher_ids").alias("entry", "publisher"))


def list_means(members: DataFrame, profile: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per campaign, null-skipping means of `columns` over its list entries.

    Every entry votes once (repeats count again); entries without a profile
    row add nothing. Campaigns keep a row even when no entry matches.
    """
    return entry_means(members.select("campaign_id", key).join(profile.select(key, *columns), key, "left"), columns)


def entry_means(entries: DataFrame, columns: list[str]) -> DataFrame:
    """Per campaign, null-skipping means of `columns` over rows that stand for its list entries.

    A campaign's entries lie scattered by user or publisher, so that adding up before the
    shuffle would merge few of them, and send a sum and a count for each value.
    """
    return (entries.select("campaign_id", *columns).repartition("campaign_id").groupBy("campaign_id")
            .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]))


def campaign_audience_means(campaigns: DataFrame, impressions: DataFrame, users: DataFrame,
                            mode: str = CYCLIC) -> DataFrame:
    members = audience_members(valid_campaigns(campaigns))
    profile = users_with_profile(impressions, users, mode)
    return list_means(members, profile, "user_id", DEMOGRAPHICS + USER_PROFILE)


def campaign_publisher_means(campaigns: DataFrame, impressions: DataFrame, users: DataFrame,
                             mode: str = CYCLIC) -> DataFrame:
    members = publisher_members(valid_campaigns(campaigns))
    profile = profiles_from_cells(known_cells(impressions, users, mode), "publisher")
    return list_means(members, profile, "publisher", PUBLISHER_PROFILE)


def features_from_parts(parsed: DataFrame, user_profile: DataFrame,
                        publisher_profile: DataFrame, mode: str = CYCLIC) -> DataFrame:
    """Assemble the 36 features from parsed campaigns and both profiles."""
    calendar = parsed.select(
        "campaign_id", *calendar_columns(mode),
        list_size("publishers").alias("publishers_size"),
        "cpm",
        scaled_hour("hour_start", mode).alias("hour_start"),
        scaled_hour("hour_end", mode).alias("hour_end"),
        "audience_size",
    )
    audience = list_means(audience_members(parsed), user_profile, "user_id",
                          DEMOGRAPHICS + USER_PROFILE)
    placement = list_means(publisher_members(parsed), publisher_profile, "publisher",
                           PUBLISHER_PROFILE)
    return (calendar.join(audience, "campaign_id", "inner")
            .join(placement, "campaign_id", "inner")
            .select("campaign_id", *FEATURES))


def campaign_features(campaigns: DataFrame, impressions: DataFrame, users: DataFrame,
                      mode: str = CYCLIC) -> DataFrame:
    """One row per campaign whose lists parse: campaign_id and the 36 features.

    Profiles use the whole log, whatever the campaign's dates; nulls stay null.
    The log is read once: both profiles start from its written (user, publisher) sums. A
    user's sums lie in one file, so that they are added up before they are shuffled.
    """
    cells = written_once(known_cells(impressions, users, mode))
    user_profile = clean_users(users).join(profiles_from_cells(cells, "user_id"), "user_id", "left")
    publisher_profile = profiles_from_cells(cells, "publisher")
    return features_from_parts(valid_campaigns(campaigns), user_profile, publisher_profile, mode)


def campaign_list_sizes(campaigns: DataFrame) -> DataFrame:
    """List lengths (repeats counted), distinct audience ids and the gap to audience_size."""
    parsed = valid_campaigns(campaigns)
    return parsed.select(
        "campaign_id",
        F.size("publisher_ids").alias("publishers_size"),
        F.size("user_id_list").alias("n_user_entries"),
        F.size(F.array_distinct("user_id_list")).alias("n_distinct_users"),
        "audience_size",
        (F.size("user_id_list").cast("bigint") - F.col("audience_size")).alias("size_gap"),
    )


def feature_summary(features: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """Per feature: non-null and null counts, min, max and mean, in one pass."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.count(F.lit(1)).alias(f"{c}__rows"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                 F.avg(v).alias(f"{c}__mean")]
    wide = features.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("n_values"),
                 (F.col(f"{c}__rows") - F.col(f"{c}__n")).alias("n_nulls"),
                 F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
                 F.col(f"{c}__mean").alias("mean_value"))
        for c in columns])
    return wide.select(F.inline(rows))
