"""Estimated reach of campaign placements: who saw any ad on a campaign's publishers in its hours.

Users are dealt into SLICES by a hash of their id. The task of a slice keeps a small
HyperLogLog sketch of its own users for each publisher and hour of the log, and merges
those that a campaign covers as the campaigns pass by. Sketches thus never travel: what is
shuffled is the log's distinct views once, one short row per campaign and slice, and back
as many numbers. Slices share no user, so that their parts add up to one sketch of them all.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachcast.sources.clean import parsed_campaigns

SLICES = 16
# Up to so many users in a slice are counted exactly.
FEW = 32


class _Views:
    """One publisher's users of a slice by hour, hours ascending."""

    def __init__(self) -> None:
        self.hours: list[int] = []
        self.users: list[np.ndarray | None] = []  # their hashes; once there are sketches, only where they are few
        self.sketches: np.ndarray | None = None

    def between(self, start: int, end: int) -> slice:
        return slice(bisect_left(self.hours, start), bisect_right(self.hours, end))

    def merged(self, hours: slice, size: int) -> np.ndarray:
        if self.sketches is None:
            self._build(size)
        return self.sketches[hours].max(axis=0)

    def _build(self, size: int) -> None:
        """A line of `size` registers per hour: a hash's low bits choose one, the zeros that the others start with give its value."""
        users = np.concatenate(self.users).astype(np.int32).view(np.uint32)
        hour = np.repeat(np.arange(len(self.hours)), [len(found) for found in self.users])
        free_bits = 33 - size.bit_length()
        value = (free_bits + 1 - np.frexp((users // size).astype(np.float64))[1]).astype(np.uint8)
        order = np.argsort(value, kind="stable")  # the highest value of a register comes last and stays
        self.sketches = np.zeros((len(self.hours), size), np.uint8)
        self.sketches[hour[order], users[order] % size] = value[order]
        self.users = [found if len(found) <= 2 * FEW else None for found in self.users]


def _merge(size: int):
    """Per campaign and slice: registers without a user, the sum of 2^-value over the others, and the exact count if it is small."""
    weights = np.append(0.0, 2.0 ** -np.arange(1, 64))

    def seen_by(views: dict[int, _Views], places: list[tuple[int, int, int]]) -> tuple[int, float, int | None]:
        own = [(views[p], hours) for p, s, e in places if p in views and (hours := views[p].between(s, e)).start < hours.stop]
        if not own:
            return size, 0.0, 0
        sketch = own[0][0].merged(own[0][1], size)
        for view, hours in own[1:]:
            np.maximum(sketch, view.merged(hours, size), out=sketch)
        filled, few = int(np.count_nonzero(sketch)), None
        if filled <= FEW:
            users = [found for view, hours in own for found in view.users[hours]]
            few = None if any(found is None for found in users) else len(np.unique(np.concatenate(users)))
        return size - filled, float(weights[sketch].sum()), few

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, views = None, defaultdict(_Views)
        for batch in batches:
            found = []
            for at, publisher, hour, users, campaign, *places in batch.itertuples(index=False, name=None):
                if at != current:
                    current, views = at, defaultdict(_Views)
                if users is not None:
                    views[int(publisher)].hours.append(int(hour))
                    views[int(publisher)].users.append(users)
                else:
                    found.append((campaign, *seen_by(views, list(zip(*(p.tolist() for p in places))))))
            yield pd.DataFrame(found, columns=["campaign_id", "free", "weight", "few"]).astype({"few": "Int64"})

    return merge


def _estimate(free: Column, weight: Column, size: int) -> Column:
    """Distinct users from a sketch of `size` registers, by Ertl's estimator, which needs no correction for small or large counts."""
    share = free / F.lit(size)
    # Powers of the share of free registers vanish once 2^k is some times `size`.
    empty = share + sum(F.pow(share, F.lit(2.0 ** k)) * 2.0 ** (k - 1) for k in range(1, size.bit_length() + 6))
    return F.lit(size * size / (2 * np.log(2))) / (size * empty + weight)


def approx_campaign_placement_reach(campaigns: DataFrame, impressions: DataFrame,
                                    lg_k: int = 14) -> DataFrame:
    """Estimated distinct users who saw any ad on a campaign's publishers in its hours.

    The estimate rests on 2^lg_k registers (a standard error of 0.8% for 14) and is exact
    for small counts. Only the publisher list has to parse.
    """
    size = 2 ** lg_k // SLICES
    parsed = parsed_campaigns(campaigns).where(F.col("publishers_problem").isNull())
    places = (parsed.where("campaign_id is not null and hour_start <= hour_end")
              .select("campaign_id", F.explode(F.array_distinct("publisher_ids")).alias("publisher"), "hour_start", "hour_end")
              .groupBy("campaign_id").agg(*[F.collect_list(c).alias(f"{c}s") for c in ("publisher", "hour_start", "hour_end")]))
    user = F.xxhash64("user_id")
    views = (impressions.where("user_id is not null and publisher is not null and hour is not null")
             .select(F.pmod(user, F.lit(SLICES)).cast("int").alias("slice"), "publisher", "hour",
                     F.shiftright(user, 32).cast("int").alias("user"))
             .groupBy("slice", "publisher", "hour").agg(F.collect_set("user").alias("users")))
    asked = places.select(F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"), "*")
    # In each slice, all views come before the first campaign.
    rows = (views.unionByName(asked, allowMissingColumns=True).repartitionById(SLICES, F.col("slice"))
            .sortWithinPartitions("slice", F.col("users").isNull(), "hour"))
    found = (rows.mapInPandas(_merge(size), "campaign_id bigint, free bigint, weight double, few bigint")
             .groupBy("campaign_id").agg(F.sum("free").alias("free"), F.sum("weight").alias("weight"),
                                         F.when(F.count("few") == SLICES, F.sum("few")).alias("few")))
    users = F.coalesce(F.col("few").cast("double"), F.round(_estimate(F.col("free"), F.col("weight"), size * SLICES)))
    return (parsed.select("campaign_id").join(found, "campaign_id", "left")
            .select("campaign_id", F.coalesce(users, F.lit(0.0)).alias("approx_users")))
