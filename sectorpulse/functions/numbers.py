"""Numeric expressions for finiteness checks, strict parsing and change relative to a baseline."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, log, rint, try_divide, when

from sectorpulse.functions.columns import ColumnOrName, to_column

# Monetary amounts are considered equal if they differ by at most half a cent.
MONEY_TOLERANCE = 0.005

_RELATIVE_EPSILON = 2.0**-50
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def is_finite(number: ColumnOrName) -> Column:
    """Check that the number is neither infinite nor NaN (Spark sorts NaN above infinity). Null input gives null."""
    return F.abs(number) < math.inf


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), to_column(number))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse text as a finite double, or return null. A plain cast would also accept `1.5d` and `nan`."""
    return when(
        to_column(text).rlike(_DECIMAL_PATTERN),
        finite_or_null(to_column(text).try_cast("double")),
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse text as a 32-bit integer, or return null."""
    return when(
        to_column(text).rlike(_INTEGER_PATTERN), to_column(text).try_cast("int")
    )


def sum_or_zero(number: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `number` over the rows that satisfy `where`, returning 0 if there are none."""
    return coalesce(
        F.sum(number if where is None else when(where, to_column(number))), lit(0)
    )


def relative_change(current: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return (current - baseline) / baseline, or null if either is null or `baseline` is 0."""
    return try_divide(to_column(current) - to_column(baseline), baseline)


def magnitude_sort_key(number: ColumnOrName) -> Column:
    """Return a sort key for the absolute value, precise to about eleven significant digits.

    Floating-point sums vary slightly with the order of addition. Ranking by this key resolves true ties by the
    tie-breaker rather than by rounding error. Likewise, values within the rounding error of a ratio of 1 count as 0.
    """
    return rint(
        log(
            when(F.abs(number) < _RELATIVE_EPSILON, _RELATIVE_EPSILON).otherwise(
                F.abs(number)
            )
        )
        * 1e11
    )
