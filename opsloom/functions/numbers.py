"""Strict numeric parsing and null-safe arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts `Infinity`, `NaN`, `1d` and hexadecimal, so validate the format first.
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

SKETCH_BITS = 14


def to_number(text: Column) -> Column:
    """Parse a finite decimal as a double; null for anything else, e.g. `No Data` or `Infinity`."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`; null if `total` is zero."""
    return F.try_divide(part * 100.0, total)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable theta sketch of a group's distinct values (0.8% standard error).

    The sketch retains the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    return F.theta_sketch_agg(value, SKETCH_BITS)
