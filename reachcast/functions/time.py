"""Calendar features of the integer hour axis.

Hour 0 is midnight starting day 1 (a Monday). Floor and modulo round toward
minus infinity, so negative offsets stay on the same calendar.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Angle of one hour on the daily cycle.
HOUR_ANGLE = 2 * math.pi / 24

CYCLIC = "cyclic"
COMPOUNDED = "compounded"
HARMONIC_MODES = (CYCLIC, COMPOUNDED)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(hour: Column | str) -> Column:
    """0..23."""
    return F.pmod(_col(hour), F.lit(24))


def day_number(hour: Column | str) -> Column:
    """Days since hour 0, rounded down."""
    return F.floor(_col(hour) / F.lit(24))


def day_of_week(hour: Column | str) -> Column:
    """1 (Monday) .. 7 (Sunday)."""
    return F.pmod(day_number(hour), F.lit(7)) + F.lit(1)


def is_weekend(hour: Column | str) -> Column:
    """1 on days 6 and 7 of the week, else 0."""
    return day_of_week(hour).isin(6, 7).cast("int")


def harmonics(hour: Column | str, mode: str = CYCLIC) -> tuple[Column, Column]:
    """Cosine and sine of the hour on the daily cycle.

    `compounded` reproduces the historical feature set, where the hour was
    rescaled by the angle twice before the sine was taken.
    """
    if mode not in HARMONIC_MODES:
        raise ValueError(f"unknown harmonic mode {mode!r}")
    h = _col(hour).cast("double")
    cos = F.cos(h * F.lit(HOUR_ANGLE))
    if mode == CYCLIC:
        return cos, F.sin(h * F.lit(HOUR_ANGLE))
    return cos, F.sin(h * F.lit(HOUR_ANGLE) * F.lit(HOUR_ANGLE))


def scaled_hour(hour: Column | str, mode: str = CYCLIC) -> Column:
    """The hour as it enters the model: unchanged, or rescaled twice."""
    if mode == CYCLIC:
        return _col(hour)
    return _col(hour).cast("double") * F.lit(HOUR_ANGLE) * F.lit(HOUR_ANGLE)


def hour_end_time(hour: Column | str, origin: str) -> Column:
    """Timestamp at which hour `hour` ends: origin plus hour + 1 hours."""
    return F.timestamp_add("HOUR", _col(hour) + F.lit(1), F.lit(origin).cast("timestamp_ntz"))
