"""Column expressions used across the analytics.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
Calendar boundaries are computed from epoch microseconds, so a UTC day, an ISO week
(Monday start) and an hour never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from growthlens.schemas import FUNNEL_STAGES, MONEY_SUM

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ts) -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC (floor division)."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts))


def week_monday(ts) -> Column:
    """Monday (UTC) of the ISO week holding a timestamp.  1970-01-01 was a Thursday."""
    day = utc_day_number(ts)
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def hour_start(ts) -> Column:
    """Timestamp truncated to the UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def weeks_between(later_monday, earlier_monday) -> Column:
    """Whole weeks between two Mondays."""
    return (F.datediff(_col(later_monday), _col(earlier_monday)) / F.lit(7)).cast("int")


def stage_order(event_type="event_type") -> Column:
    """1..4 for the exact funnel stage names, NULL for any other event type."""
    c = _col(event_type)
    expr = None
    for order, name in FUNNEL_STAGES:
        expr = F.when(c == F.lit(name), F.lit(order)) if expr is None else expr.when(c == F.lit(name), F.lit(order))
    return expr


def stage_name(order="stage_order") -> Column:
    """Stage name of a stage number."""
    c = _col(order)
    expr = None
    for o, name in FUNNEL_STAGES:
        expr = F.when(c == F.lit(o), F.lit(name)) if expr is None else expr.when(c == F.lit(o), F.lit(name))
    return expr


def is_stage(event_type="event_type") -> Column:
    return _col(event_type).isin(*[name for _, name in FUNNEL_STAGES])


def pct(numerator, denominator, scale: int = 2) -> Column:
    """100·n/d rounded half away from zero; NULL when d is 0 or NULL.

    100·n is exact in double for counts, so the one division is correctly rounded and
    Spark's decimal-string rounding sees the exact value.
    """
    n, d = _col(numerator), _col(denominator)
    value = F.lit(100.0) * n.cast("double") / d.cast("double")
    return F.when(d != 0, F.round(value, scale))


def ratio(numerator, denominator, scale: int) -> Column:
    """n/d rounded half away from zero; NULL when d is 0 or NULL."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, F.round(n.cast("double") / d.cast("double"), scale))


def money_mean(total, count, scale: int = 2) -> Column:
    """Decimal total divided by a count, rounded on the decimal quotient, as double."""
    t, c = _col(total), _col(count)
    return F.when(c != 0, F.round(t.cast(MONEY_SUM) / c.cast("decimal(20,0)"), scale).cast("double"))


def money_sum(c) -> Column:
    """Sum of a money column as decimal(18,2); NULL when every value is NULL."""
    return F.sum(_col(c)).cast(MONEY_SUM)


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def blank(c) -> Column:
    """True for NULL or an empty / all-space string."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))
