"""Time columns: UTC hour/day/month/week buckets, bucket-path labels and period spines.

Hours and days are computed from epoch microseconds, so they are UTC whatever the session zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_S = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts) -> Column:
    """ts rounded down to its UTC hour, as a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(HOUR_US)))


def utc_day(ts) -> Column:
    """UTC calendar date of ts."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(HOUR_US * 24)).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of ts."""
    return F.trunc(utc_day(ts), "month")


def day_start(day) -> Column:
    """Timestamp of 00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * F.lit(DAY_S))


def week_start(day, start: dt.date) -> Column:
    """Start date of the 7-day week holding `day`, weeks counted from `start` (any weekday)."""
    offset = F.datediff(_col(day), F.lit(start))
    return F.date_add(F.lit(start), (F.floor(offset / 7) * 7).cast("int"))


#: The last millisecond that a timestamp in microseconds can hold.
LAST_MILLIS = (2**63 - 1) // 1000


def epoch_millis_text(text) -> Column:
    """A text of ASCII digits read as epoch milliseconds; anything else gives null."""
    t = _col(text)
    millis = F.regexp_replace(t, "^0+(?=[0-9])", "").try_cast("long")
    return F.when(t.rlike(r"^[0-9]+\z") & (millis <= LAST_MILLIS), F.timestamp_millis(millis))


# Bucket-path template tags and the datetime pattern each one stands for.
_TAG_PATTERNS = {
    "a": "EEE", "A": "EEEE", "b": "MMM", "B": "MMMM", "c": "EEE MMM d HH:mm:ss yyyy",
    "d": "dd", "D": "MM/dd/yy", "H": "HH", "I": "hh", "j": "DDD", "k": "H", "l": "h",
    "m": "MM", "M": "mm", "p": "a", "S": "ss", "y": "yy", "Y": "yyyy", "z": "Z",
}


def bucket_label(ts, template: str, headers=None) -> Column:
    """Time-bucket label of ts from a template such as '%Y%m%d/%H' (formatted in the session zone).

    Tags: %a %A %b %B %c %d %D %H %I %j %k %l %m %M %p %s (epoch seconds) %S %t (epoch
    millis) %y %Y %z %%. %{name} is the header `name` when a headers map is given. Unknown
    tags give ''.
    """
    t = _col(ts)
    parts: list[Column] = []
    for m in re.finditer(r"%\{([^}]*)\}|%(.)|([^%]+)|%$", template):
        name, tag, literal = m.group(1), m.group(2), m.group(3)
        if literal is not None:
            parts.append(F.lit(literal))
        elif name is not None:
            parts.append(F.coalesce(_col(headers)[name], F.lit("")) if headers is not None else F.lit(""))
        elif tag == "%":
            parts.append(F.lit("%"))
        elif tag == "s":
            parts.append(F.unix_seconds(t).cast("string"))
        elif tag == "t":
            parts.append(F.unix_millis(t).cast("string"))
        elif tag in _TAG_PATTERNS:
            parts.append(F.date_format(t, _TAG_PATTERNS[tag]))
        else:
            parts.append(F.lit(""))
    return F.concat(*parts) if parts else F.lit("")


def period_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per calendar day from start to end inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias(name))


def hour_spine(spark: SparkSession, start: dt.datetime, end: dt.datetime, name: str = "hour") -> DataFrame:
    """One row per hour in [start, end)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("timestamp"),
                             F.lit(end - dt.timedelta(hours=1)).cast("timestamp"),
                             F.expr("interval 1 hour"))).alias(name))


def filter_period(df: DataFrame, ts: str, start, end) -> DataFrame:
    """Rows with start <= ts < end (a half-open period, so adjacent periods never overlap)."""
    return df.filter((F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end)))
