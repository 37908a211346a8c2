"""Exact ratios and duration rounding.

Mart ratios are exact decimals rounded once, half away from zero. Rounding an
average twice, or banker's rounding, gives different answers (1/201 to two
places is 0.00; 1/32 to four places is 0.0313).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(num: Column, den: Column, places: int, precision: int) -> Column:
    """``num / den`` exactly, rounded half away from zero to ``places``, as
    ``decimal(precision, places)``; NULL when ``den`` is 0 or NULL."""
    exact = F.try_divide(num.cast("decimal(20,0)"), F.nullif(den, F.lit(0)).cast("decimal(20,0)"))
    return F.round(exact, places).cast(f"decimal({precision},{places})")


def duration_minutes(seconds: Column) -> Column:
    """Seconds / 60 to two places, half away from zero; 0 and NULL give
    NULL, negative values are kept."""
    exact = F.nullif(seconds, F.lit(0)).cast("decimal(12,0)") / F.lit(60)
    return F.round(exact, 2).cast("decimal(10,2)")


def count_true(c: Column) -> Column:
    """Rows where ``c`` is true; NULL counts as not true."""
    return F.count_if(F.coalesce(c, F.lit(False)))


def sum_positive(c: Column) -> Column:
    """Sum of positive values, 0 when there are none."""
    return F.coalesce(F.sum(F.when(c > 0, c)), F.lit(0)).cast("long")
