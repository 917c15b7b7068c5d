"""Column expressions over document texts that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space and the control characters tab to carriage return part words.
_BREAKS = "\t\n\x0b\x0c\r"


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space; null has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), _BREAKS, " " * len(_BREAKS))
    return F.array_remove(F.split(spaced, " "), "")


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_column(df: DataFrame) -> Column:
    return F.coalesce(F.col("text"), F.lit(""))
