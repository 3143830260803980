"""Time features as Column expressions (no shuffle, whole-stage codegen).

Transaction times arrive as text.  A value is read only when, after
trimming surrounding white space, it has exactly the layout
``yyyy-MM-dd HH:mm:ss`` and names a real calendar time; anything else
(other layouts, ISO forms with ``T``/``Z``, impossible dates, empty text)
becomes NULL.  Values are TIMESTAMP_NTZ, so no session time zone can move
an hour or a date.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_LAYOUT = r"^\d{4}-\d{2}-\d{2}$"
EPOCH_TEXT = "1970-01-01 00:00:00"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(text: Column) -> Column:
    """Text without white space at either end."""
    return F.btrim(text, F.lit(" \t\n\r\f\v"))


def parse_ts(col="trans_date_trans_time") -> Column:
    """Trimmed ``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ, else NULL."""
    text = strip(_c(col))
    return F.when(text.rlike(TS_LAYOUT), text.try_cast("timestamp_ntz"))


def parse_date(col="dob", trim: bool = False) -> Column:
    """``yyyy-MM-dd`` text naming a real date to DATE, else NULL."""
    text = strip(_c(col)) if trim else _c(col)
    return F.when(text.rlike(DATE_LAYOUT), text.try_cast("date"))


def is_date_text(col) -> Column:
    """True when trimmed text reads as a real ``yyyy-MM-dd`` date or time."""
    text = strip(_c(col))
    as_date = F.when(text.rlike(DATE_LAYOUT), text.try_cast("date"))
    as_ts = F.when(text.rlike(TS_LAYOUT), text.try_cast("timestamp_ntz"))
    return F.coalesce(as_date.isNotNull() | as_ts.isNotNull(), F.lit(False))


def hour(ts) -> Column:
    return F.hour(_c(ts))


def weekday(ts) -> Column:
    """Day of week with Monday = 0 through Sunday = 6."""
    return F.weekday(_c(ts))


def calendar_parts(ts="ts") -> dict[str, Column]:
    """Hour, day of month, month, year and Monday-based weekday."""
    t = _c(ts)
    return {
        "trans_hour": F.hour(t),
        "trans_day": F.dayofmonth(t),
        "trans_month": F.month(t),
        "trans_year": F.year(t),
        "trans_dayofweek": F.weekday(t),
    }


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when false or NULL; never NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def calendar_flags(ts="ts") -> dict[str, Column]:
    """Quarter-end month and weekend flags."""
    t = _c(ts)
    return {
        "is_quarter": flag(F.month(t).isin(3, 6, 9, 12)),
        "is_weekend": flag(F.weekday(t).isin(5, 6)),
    }


def night_window(h: Column) -> Column:
    """Hours 22:00-03:59, the window where fraud concentrates."""
    return h.isin(22, 23, 0, 1, 2, 3)


def hour_flags(ts="ts") -> dict[str, Column]:
    """Daytime, late-evening and night flags; the night split by weekend.

    The two ``9pm_6am`` flags keep their historical names but cover the
    22:00-03:59 window, and the weekend is that of the row's own date.
    """
    t = _c(ts)
    h = F.hour(t)
    night = night_window(h)
    weekend = F.weekday(t).isin(5, 6)
    return {
        "is_daytime_7_20": flag(h.between(7, 20)),
        "is_peak_fraud_22_23": flag(h.isin(22, 23)),
        "is_fraud_time": flag(night),
        "weekend_9pm_6am": flag(night & weekend),
        "weekday_9pm_6am": flag(night & ~weekend),
    }


def cyclic_encoding(ts="ts") -> dict[str, Column]:
    """Sine and cosine of the hour (period 24) and month (period 12)."""
    t = _c(ts)
    h = F.hour(t).cast("double")
    m = F.month(t).cast("double")
    two_pi = 2.0 * math.pi
    return {
        "hour_sin": F.sin(F.lit(two_pi) * h / F.lit(24.0)),
        "cos_hour": F.cos(F.lit(two_pi) * h / F.lit(24.0)),
        "month_sin": F.sin(F.lit(two_pi) * m / F.lit(12.0)),
        "month_cos": F.cos(F.lit(two_pi) * m / F.lit(12.0)),
    }


# Daypart codes and labels of the fraud model: night 22-03, morning 4-9,
# day 10-17, evening otherwise (a missing hour also counts as evening).
DAYPART_LABELS = ["night", "morning", "day", "evening"]


def daypart_code(h: Column) -> Column:
    return (F.when(night_window(h), F.lit(0))
            .when(h.between(4, 9), F.lit(1))
            .when(h.between(10, 17), F.lit(2))
            .otherwise(F.lit(3)))


def daypart(ts="ts") -> dict[str, Column]:
    code = daypart_code(F.hour(_c(ts)))
    label = F.element_at(F.array(*[F.lit(x) for x in DAYPART_LABELS]), code + 1)
    return {"hour_bin": label, "hour_bin_code": code}


def study_hour_band(h: Column) -> Column:
    """Right-closed hour bands of the amount study: 0-3, 4-9, 10-17, 18-23.

    Unlike the daypart, 22-23 fall in the last band; NULL stays NULL.
    """
    return (F.when(h.isNull(), F.lit(None).cast("int"))
            .when(h <= 3, F.lit(0))
            .when(h <= 9, F.lit(1))
            .when(h <= 17, F.lit(2))
            .when(h <= 24, F.lit(3)))


def epoch_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock timestamp."""
    return seconds_between(F.lit(EPOCH_TEXT).cast("timestamp_ntz"), ts)


def seconds_between(start, end) -> Column:
    """Whole seconds between two wall-clock timestamps, the same in every session time zone."""
    return (_c(end) - _c(start)).cast("bigint")


def hour_start(ts) -> Column:
    """The wall-clock hour that holds a timestamp of whole seconds."""
    return _c(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(_c(ts)), F.second(_c(ts)))
