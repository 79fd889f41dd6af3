"""Exact arithmetic in units of 10^-20.

A score is a decimal with 20 places. Inside a job every amount is carried as
an integer count of units (10^-20): shares fit a ``bigint``, sums are taken as
``decimal(38,0)``, and the result is turned into ``decimal(38,20)`` once per
output row. Division truncates toward zero, as the scoring step requires;
Spark's decimal ``/`` rounds half up and would change the last digit.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACES = 20
UNITS_PER_ONE = 10**PLACES
SCORE_TYPE = "decimal(38,20)"
UNITS_TYPE = "decimal(38,0)"
DEFAULT_TOTAL_MASS = 1000
DEFAULT_NODE_COUNT = 62586
LONG_MAX = 2**63 - 1
# decimal(38,0) division stays exact while the dividend is below 10^32.
UNITS_LIMIT = 10**32


def base_units(total_mass=DEFAULT_TOTAL_MASS, node_count: int = DEFAULT_NODE_COUNT) -> int:
    """Starting mass of each source, ``total_mass / node_count`` truncated to 20 places, in units."""
    mass = Fraction(str(total_mass))
    if mass < 0:
        raise ValueError("total_mass must not be negative")
    if int(node_count) < 1:
        raise ValueError("node_count must be at least 1")
    units = (mass * UNITS_PER_ONE) // int(node_count)
    if units >= UNITS_LIMIT:
        raise ValueError("total_mass / node_count is too large for exact 38-digit sums")
    return int(units)


def truncated_div(units, divisor: Column) -> Column:
    """``units // divisor`` for a non-negative amount and a positive integer column.

    ``units`` is a Python int or a ``decimal(38,0)`` column. Small constants use
    the JVM's integral ``div`` on longs; anything larger goes through exact
    decimal arithmetic, where ``u - u % d`` is divisible by ``d``.
    """
    if isinstance(units, int) and 0 <= units <= LONG_MAX:
        return F.call_function("div", F.lit(units).cast("bigint"), divisor.cast("bigint"))
    u = (F.lit(str(units)) if isinstance(units, int) else units).cast(UNITS_TYPE)
    d = divisor.cast(UNITS_TYPE)
    return ((u - u % d) / d).cast(UNITS_TYPE)


def units_to_score(units: Column) -> Column:
    """Turn an integer count of units into ``decimal(38,20)`` without rounding."""
    return F.concat(units.cast(UNITS_TYPE).cast("string"), F.lit("E-20")).cast(SCORE_TYPE)


def score_to_units(score: Column) -> Column:
    """Turn a ``decimal(38,20)`` into its integer count of units."""
    return (score.cast(SCORE_TYPE) * F.lit(str(UNITS_PER_ONE)).cast("decimal(21,0)")).cast(UNITS_TYPE)


def units_literal(units: int) -> Column:
    """A units constant as ``decimal(38,20)``."""
    return F.lit(f"{units}E-20").cast(SCORE_TYPE)


def units_to_text(units: int) -> str:
    """Plain 20-place text of a units constant, for messages and tests."""
    whole, frac = divmod(units, UNITS_PER_ONE)
    return f"{whole}.{frac:020d}"
