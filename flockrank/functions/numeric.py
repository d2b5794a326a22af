"""Numeric expressions that keep nulls as nulls.

Spark's ``least``/``greatest`` turn a null into the bound and ANSI division
raises on zero, so every helper here guards nulls and divisors explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, at most one decimal point. Nothing is captured and no
# digit is tried twice, as the pattern runs on most cells of every line.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)$"


def parse_double(stripped: Column) -> Column:
    """Plain decimal text to double; units, commas and words give null."""
    return F.when(stripped.rlike(DECIMAL_PATTERN), stripped).try_cast("double")


def parse_int(stripped: Column) -> Column:
    """Decimal text to int when the number is whole ('2.0' -> 2, '2.5' -> null)."""
    d = parse_double(stripped)
    return F.when(d == F.floor(d), d.try_cast("int"))


def clamp(c: Column, lo, hi) -> Column:
    """Clip into [lo, hi]; a null stays null instead of becoming a bound."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def null_if_negative(c: Column) -> Column:
    return F.when(c >= 0, c)


def row_mean(cols: Sequence[Column]) -> Column:
    """Mean of the non-null values of a row; null when all are null."""
    total = None
    count = None
    for c in cols:
        v = F.coalesce(c.cast("double"), F.lit(0.0))
        n = F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0))
        total = v if total is None else total + v
        count = n if count is None else count + n
    return F.when(count > 0, total / count)


def weighted_sum(pairs: Sequence[tuple[Column, float]]) -> Column:
    """Sum of weight * value over the pairs; a null value adds nothing."""
    total = F.lit(0.0)
    for c, w in pairs:
        total = total + F.coalesce(c.cast("double") * F.lit(float(w)), F.lit(0.0))
    return total
