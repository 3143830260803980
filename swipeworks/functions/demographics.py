"""Cardholder features: age in three conventions, age bands, gender codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipeworks.functions.time import _c, seconds_between

SECONDS_PER_YEAR = 365.25 * 86400.0
STUDY_AS_OF = "2021-01-01"


def age_elapsed(dob_date, ts) -> Column:
    """Seconds from the birth date (at midnight) to the time over a Julian year.

    Negative ages are raised to 0; a missing input gives NULL (a plain
    ``greatest`` would turn NULL into 0).
    """
    secs = seconds_between(_c(dob_date).cast("timestamp_ntz"), ts)
    age = secs.cast("double") / F.lit(SECONDS_PER_YEAR)
    return F.when(age < 0, F.lit(0.0)).otherwise(age)


def age_days(dob_date, ts) -> Column:
    """Whole days between the two dates over 365.25, negative allowed."""
    return F.datediff(F.to_date(_c(ts)), _c(dob_date)).cast("double") / F.lit(365.25)


def age_study(dob_date, as_of: str = STUDY_AS_OF) -> Column:
    """Whole days to a fixed date, integer-divided by 365 toward minus infinity."""
    days = F.datediff(F.lit(as_of).cast("date"), _c(dob_date))
    return F.floor(days.cast("double") / F.lit(365.0)).cast("int")


def left_closed_bins(x: Column, edges: list[float], outside: int = -1) -> Column:
    """Code i for edges[i] <= x < edges[i+1]; ``outside`` otherwise or when NULL."""
    expr = None
    for i in range(len(edges) - 1):
        cond = (x >= F.lit(edges[i])) & (x < F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(outside))


# Age bands of the amount model, closed on the left: 18-25, 25-35, 35-50,
# 50-65, 65-100; younger, 100 and above, or unknown give -1.
MODEL_AGE_EDGES = [18, 25, 35, 50, 65, 100]


def age_bin(age: Column) -> Column:
    return left_closed_bins(age, MODEL_AGE_EDGES)


def age_group(age_years: Column) -> Column:
    """Right-closed groups of the amount study: <=25, 26-35, 36-45, 46-60, >60."""
    return (F.when(age_years.isNull(), F.lit(None).cast("int"))
            .when(age_years <= 25, F.lit(0))
            .when(age_years <= 35, F.lit(1))
            .when(age_years <= 45, F.lit(2))
            .when(age_years <= 60, F.lit(3))
            .otherwise(F.lit(4)))


# Report bands: '0-15' holds 0..15, then right-closed five-year bands to 100.
REPORT_AGE_EDGES = [0, 15] + list(range(20, 101, 5))


def report_age_band(age: Column) -> Column:
    """Label of the right-closed report band, NULL outside [0, 100]."""
    e = REPORT_AGE_EDGES
    expr = F.when((age >= F.lit(e[0])) & (age <= F.lit(e[1])), F.lit(f"{e[0]}-{e[1]}"))
    for lo, hi in zip(e[1:-1], e[2:]):
        expr = expr.when((age > F.lit(lo)) & (age <= F.lit(hi)), F.lit(f"{lo}-{hi}"))
    return expr


def report_age_labels() -> list[str]:
    e = REPORT_AGE_EDGES
    return [f"{lo}-{hi}" for lo, hi in zip(e[:-1], e[1:])]


def gender_amount(col="gender") -> Column:
    """F -> 0, M -> 1, anything else NULL (exact text)."""
    g = _c(col)
    return F.when(g == "F", F.lit(0.0)).when(g == "M", F.lit(1.0)).otherwise(F.lit(None).cast("double"))


def gender_fraud(col="gender") -> Column:
    """F -> 0, M -> 1, anything else one half (exact text)."""
    g = _c(col)
    return F.when(g == "F", F.lit(0.0)).when(g == "M", F.lit(1.0)).otherwise(F.lit(0.5))
