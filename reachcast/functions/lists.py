"""Packed id lists: comma-separated decimal integers in one string.

A list is valid when every comma-separated token, with surrounding white space
trimmed, is an optionally signed run of decimal digits that fits a 64-bit
integer. A cast that gives null for what it cannot read decides on all tokens at
once. It also trims control characters and such, so a list may only hold digits,
signs, commas and white space. Both checks are native expressions that read the
list once, without a regular expression per token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE = " \t\n\x0b\f\r"
# What no valid list holds.
_FOREIGN = r"[^0-9, \t\n\x0B\f\r+-]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(packed: Column | str) -> Column:
    """Tokens of the list, trimmed of white space; null for a null list."""
    return F.transform(F.split(_col(packed), ","), lambda t: F.trim(t, F.lit(_WHITE)))


def list_size(packed: Column | str) -> Column:
    """Number of tokens, repeats counted."""
    return F.size(F.split(_col(packed), ","))


def _as_bigints(c: Column) -> Column:
    """The tokens as integers, null where one is none."""
    return F.split(c, ",").try_cast("array<bigint>")


def list_problem(packed: Column | str) -> Column:
    """'null', 'empty', 'bad_token' or null when the list parses."""
    c = _col(packed)
    return (F.when(c.isNull(), F.lit("null"))
            .when(F.trim(c, F.lit(_WHITE)) == "", F.lit("empty"))
            .when(c.rlike(_FOREIGN) | F.exists(_as_bigints(c), F.isnull), F.lit("bad_token")))


def is_valid_list(packed: Column | str) -> Column:
    """True when every trimmed token is a 64-bit decimal integer."""
    return list_problem(packed).isNull()


def parse_id_list(packed: Column | str) -> Column:
    """array<bigint> in list order, repeats kept; null when the list is invalid."""
    c = _col(packed)
    return F.when(is_valid_list(c), _as_bigints(c))
