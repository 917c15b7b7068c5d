"""Label transforms and forecast bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Production Box-Cox parameter of the reach labels.
DEFAULT_LAMBDA = 0.23
# Offset that lets the log transform accept zero reach.
LOG_OFFSET = 0.0001


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def box_cox(x: Column | str, lmbda: float) -> Column:
    """(x^l - 1) / l; 0 maps to -1/l."""
    if lmbda == 0:
        raise ValueError("lambda 0 has no power form; use a positive lambda")
    return (F.pow(_col(x), F.lit(float(lmbda))) - F.lit(1.0)) / F.lit(float(lmbda))


def inverse_box_cox(x: Column | str, lmbda: float, signed: bool = True) -> Column:
    """Undo box_cox. With z = l*x + 1: sign(z)*|z|^(1/l), which can be negative.

    `signed=False` gives the plain power z^(1/l), null for z < 0. NaN input
    gives null.
    """
    if lmbda == 0:
        raise ValueError("lambda 0 has no power form; use a positive lambda")
    v = F.nanvl(_col(x).cast("double"), F.lit(None).cast("double"))
    z = F.lit(float(lmbda)) * v + F.lit(1.0)
    if signed:
        return F.signum(z) * F.pow(F.abs(z), F.lit(1.0 / lmbda))
    return F.when(z >= 0, F.pow(z, F.lit(1.0 / lmbda)))


def offset_log(x: Column | str, offset: float = LOG_OFFSET) -> Column:
    """ln(x + offset)."""
    return F.ln(_col(x) + F.lit(offset))


def nan_to_null(x: Column | str) -> Column:
    """NaN becomes null; every other value is kept."""
    c = _col(x)
    return F.nanvl(c, F.lit(None).cast("double"))


def clip_unit(x: Column | str) -> Column:
    """Bound a share to [0, 1]; null and NaN stay missing (null)."""
    v = nan_to_null(x)
    return F.when(v < 0, F.lit(0.0)).when(v > 1, F.lit(1.0)).otherwise(v)
