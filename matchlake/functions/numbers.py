"""Column expressions for rates, binning and game time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_MINUTE = 60_000
MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def true_fraction(column: str) -> Column:
    """Aggregate to the fraction of non-null values that are true; null if there are no values."""
    return F.avg(F.col(column).cast("double"))


def quantile_sketch(column: str, probabilities: list[float]) -> Column:
    """Aggregate to approximate quantiles: values from `column` with at most 0.1% rank error."""
    return F.percentile_approx(column, probabilities, accuracy=1000)


def round_down(value: Column, step: int) -> Column:
    """Round `value` toward negative infinity to a multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide `value` by `divisor` without casting to double."""
    return F.call_function("div", round_down(value, divisor), F.lit(divisor))


def game_phase(timestamp_ms: Column, phase_minutes: int) -> Column:
    """Return the start minute of the `phase_minutes`-long phase containing a game timestamp."""
    return round_down(floor_div(timestamp_ms, MILLIS_PER_MINUTE), phase_minutes)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), _MICROS_PER_DAY).cast("int")
    )
