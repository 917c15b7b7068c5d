"""Campaign features from only what the log had delivered when a campaign was planned.

A profile as of a moment is made of sums over the impressions received before it. For
every listed user or publisher of every campaign these sums are looked up as of the
campaign's planning time: events and lookups are laid out together by key and time, and
one pass adds up the events. No pair of an impression and a campaign is ever built.

The log is dealt out by user once, for removing repeats, finding out who saw a publisher
for the first time and adding up each user's history. A publisher's impressions are dealt
out by hour: the pass gives what the hour of a lookup adds, and the totals of the earlier
hours give the rest. Rows travel with the columns of the log; what the profiles average
is worked out where it is added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachcast.functions.lists import list_size
from reachcast.functions.time import CYCLIC, harmonics, hour_of_day, is_weekend, scaled_hour
from reachcast.operators.features import calendar_columns, entry_means
from reachcast.schemas import DEMOGRAPHICS, FEATURES, PUBLISHER_PROFILE, USER_PROFILE
from reachcast.sources.clean import clean_users, valid_campaigns

HOUR_MICROS = 3_600_000_000


def _micros(time: str) -> Column:
    """A time without zone as microseconds since 1970."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {time})")


def _adder(own: list[str], values: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces `values` by their sums and counts since the last row that has `_at` 1, and keeps lookups and last rows."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0.0
        for batch in batches:
            if not batch.num_rows:
                continue
            group = np.cumsum(batch["_at"].to_numpy() == 1)  # 0: rows that go on from the last batch
            found = [batch[v].fill_null(0).to_numpy() for v in values] + [batch[v].is_valid().to_numpy(False).astype(float) for v in values]
            found = pd.DataFrame(np.column_stack(found)).groupby(group)
            # Sums of pandas turn infinite values into missing ones as soon as anything is added.
            finite = all(np.isfinite(batch[v].fill_null(0).to_numpy()).all() for v in values)
            sums = found.cumsum().to_numpy() if finite else np.concatenate([part.to_numpy().cumsum(0) for _, part in found])
            sums[group == 0] += before
            before = sums[-1].copy()
            kept = ~batch["_event"].to_numpy(False) | batch["_last"].to_numpy(False)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].filter(pa.array(kept)) for c in own), *(pa.array(column) for column in sums[kept].T)],
                [*own, *(f"{v}_sum" for v in values), *(f"{v}_n" for v in values)])

    return added


def running_sums(rows: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
    """The lookups among `rows`, and the last row of each key, with `<value>_sum` and `<value>_n` up to there.

    Events have `_event` set. Those at the very `micros` of a lookup do not count for it.
    """
    order = Window.partitionBy(*keys).orderBy("micros", "_event")
    laid_out = rows.select("*", F.row_number().over(order).alias("_at"), F.lead(F.lit(1)).over(order).isNull().alias("_last"))
    own = [*rows.columns, "_last"]
    table = laid_out.select(*own, "_at", *[F.when(F.col("_event"), v.cast("double")).alias(f"_{name}") for name, v in values.items()])
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in table.select(*own).schema]
    names = [f"_{name}" for name in values]
    sums = table.mapInArrow(_adder(own, names), ", ".join([*kinds, *(f"`{n}_{part}` double" for part in ("sum", "n") for n in names)]))
    return sums.withColumnsRenamed({f"_{name}_{part}": f"{name}_{part}" for name in values for part in ("sum", "n")})


def _with_earlier_hours(sums: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Lookups with sums of their own hour, given the sums of the key's earlier hours as well."""
    # All lookups, and one row per key and hour with its totals.
    parts = F.array(F.when(~F.col("_event"), F.lit(False)), F.when(F.col("_last"), F.lit(True)))
    rows = sums.select("*", F.explode(parts).alias("_total")).where("_total is not null")
    earlier = Window.partitionBy(key).orderBy("_hour", "_total").rowsBetween(Window.unboundedPreceding, -1)
    added = {c: F.col(c) + F.coalesce(F.sum(F.when(F.col("_total"), F.col(c))).over(earlier), F.lit(0.0)) for c in columns}
    return rows.select(*[c for c in rows.columns if c not in columns], *[v.alias(c) for c, v in added.items()]).where("not _total")


def _known_log(impressions: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct impressions of known users, dealt out by user; `met` is 1 where a user sees a publisher for the first time."""
    log = (impressions.select("user_id", _micros("received_at").alias("micros"), "hour", "publisher", "cpm")
           .where("user_id is not null").repartition("user_id").distinct().join(people, "user_id"))
    meeting = F.row_number().over(Window.partitionBy("user_id", "publisher").orderBy("micros"))
    return log.select("*", F.when(meeting == 1, 1).alias("met"), F.lit(True).alias("_event"))


def _profile(value: str) -> Column:
    return F.try_divide(F.col(f"{value}_sum"), F.col(f"{value}_n"))


def campaign_features_as_planned(campaigns: DataFrame, plans: DataFrame, impressions: DataFrame, users: DataFrame,
                                 mode: str = CYCLIC) -> DataFrame:
    """campaign_id, planned_at and the 36 features as they were known at planned_at.

    One row per planned campaign whose lists parse. Profiles are made of impressions
    received before planned_at, whatever their hour; a listed user or publisher without
    one has no profile, and means skip it. Demographics carry no date and are as of today.
    """
    planned = valid_campaigns(campaigns).join(plans.distinct(), "campaign_id")
    people = clean_users(users)
    log = _known_log(impressions, people)
    h0, h1 = harmonics("hour", mode)
    of_hour = {"time": hour_of_day("hour"), "weekend": is_weekend("hour"), "h0": h0, "h1": h1}

    def lookups(ids: str, key: str) -> DataFrame:
        return planned.select("campaign_id", _micros("planned_at").alias("micros"), F.explode(ids).alias(key), F.lit(False).alias("_event"))

    listed = lookups("user_id_list", "user_id").repartition("user_id").join(people, "user_id", "left")
    values = {**of_hour, "cpm": F.col("cpm"), "publisher": F.col("publisher"), "met": F.col("met"), "views": F.lit(1)}
    history = running_sums(log.unionByName(listed, allowMissingColumns=True), ["user_id"], values).where("not _event")
    audience = history.select(
        "campaign_id", *DEMOGRAPHICS, *[_profile(v).alias(name) for v, name in zip(["cpm", "weekend", "time", "h0", "h1", "publisher"], USER_PROFILE)],
        F.when(F.col("views_n") > 0, F.col("met_n")).alias(USER_PROFILE[-1]))

    names = ["time", "h0", "h1", "weekend", "cpm", "user_id", *DEMOGRAPHICS]
    values = {**of_hour, **{c: F.col(c) for c in ("cpm", "user_id", *DEMOGRAPHICS, "met")}, "views": F.lit(1)}
    events = log.where("publisher is not null").unionByName(lookups("publisher_ids", "publisher"), allowMissingColumns=True)
    hourly = running_sums(events.withColumn("_hour", F.floor(F.col("micros") / HOUR_MICROS)), ["publisher", "_hour"], values)
    placement = _with_earlier_hours(hourly, "publisher", [f"{v}_{part}" for v in values for part in ("sum", "n")]).select(
        "campaign_id", *[_profile(v).alias(name) for v, name in zip(names, PUBLISHER_PROFILE)],
        F.when(F.col("views_n") > 0, F.col("met_n")).alias(PUBLISHER_PROFILE[-1]))

    calendar = planned.select("campaign_id", "planned_at", *calendar_columns(mode), list_size("publishers").alias("publishers_size"), "cpm",
                              scaled_hour("hour_start", mode).alias("hour_start"), scaled_hour("hour_end", mode).alias("hour_end"), "audience_size")
    return (calendar.join(entry_means(audience, DEMOGRAPHICS + USER_PROFILE), "campaign_id")
            .join(entry_means(placement, PUBLISHER_PROFILE), "campaign_id").select("campaign_id", "planned_at", *FEATURES))
