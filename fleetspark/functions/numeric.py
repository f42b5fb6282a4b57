"""Rounding and decimal conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark.schemas import STORED_DECIMALS


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Round half-up (away from zero on ties) to ``scale`` places.

    On decimals this is exact. On doubles Spark rounds the shortest decimal text of the
    value, so 1.005 becomes 1.01.
    """
    return F.round(col, scale)


def as_double(col: Column) -> Column:
    return col.cast("double")


def to_stored_decimal(col: Column, name: str) -> Column:
    """Cast a value to the stored decimal type of column ``name``, rounding half-up.

    Under ANSI mode a value that does not fit the precision raises, which is the stored
    overflow rule.
    """
    precision, scale = STORED_DECIMALS[name]
    return col.cast(f"decimal({precision},{scale})")
