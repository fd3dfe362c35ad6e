"""Small column expressions used throughout the package.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The decision-threshold grid: 181 values from 0.05 to 0.95.  A value is
# computed as i * step + 0.05 in double precision, which NumPy, Spark and
# DuckDB all evaluate bit for bit alike.
GRID_SIZE = 181
GRID_LOW = 0.05
GRID_HIGH = 0.95
GRID_STEP = (GRID_HIGH - GRID_LOW) / (GRID_SIZE - 1)


def grid_value(i: int) -> float:
    return i * GRID_STEP + GRID_LOW


def grid_value_col(i: Column) -> Column:
    return i.cast("double") * F.lit(GRID_STEP) + F.lit(GRID_LOW)


def grid_cell(p: Column) -> Column:
    """Largest grid index whose threshold is <= p, or -1 when p is below all.

    A prediction at grid index i is positive exactly when i <= grid_cell(p).
    The division gives a first guess that can be one off through rounding; the
    guess is then checked against the grid values themselves.
    """
    guess = F.least(
        F.lit(GRID_SIZE - 1),
        F.greatest(F.lit(-1), F.floor((p - F.lit(GRID_LOW)) / F.lit(GRID_STEP)).cast("int")),
    )
    return (
        F.when((guess < GRID_SIZE - 1) & (grid_value_col(guess + 1) <= p), guess + 1)
        .when((guess >= 0) & (grid_value_col(guess) > p), guess - 1)
        .otherwise(guess)
    )


def is_number(c: Column) -> Column:
    """True when a double is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that it counts as missing (Spark orders NaN above all numbers)."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def predict_at(p: Column, threshold) -> Column:
    """Inclusive threshold: 1 when p >= t, 0 below, NULL for a missing score."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(is_number(p), (p >= t).cast("int"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0 (the metrics' zero-division rule)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def sql_string(value: str) -> str:
    """A Spark SQL literal for any text, immune to quoting and escape settings."""
    return f"CAST(X'{value.encode('utf-8').hex()}' AS STRING)"


def sql_double(value: float) -> str:
    """A Spark SQL double literal that parses back to the same bits."""
    v = float(value)
    if v != v or v in (float("inf"), float("-inf")):
        raise ValueError(f"not a finite double: {value!r}")
    return f"CAST('{v!r}' AS DOUBLE)"
