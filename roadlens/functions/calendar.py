"""Calendar and time-stamp column functions (all JVM-side expressions)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text stamps the feeds deliver: exactly ``yyyy-MM-dd HH:mm:ss``.
STRICT_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

WEEKDAY, SATURDAY, SUNDAY = 0, 1, 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_type(date_col: Column | str) -> Column:
    """0 for Monday to Friday, 1 for Saturday, 2 for Sunday; holidays are ignored."""
    return F.greatest(F.weekday(_col(date_col)) - 4, F.lit(0)).cast("int")


def parse_strict_ts(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to timestamp_ntz; anything else gives null.

    The shape check rejects slashes, a ``T`` separator, missing seconds and bare
    digits; the cast then rejects impossible dates and times.
    """
    t = _col(text)
    return F.when(t.rlike(STRICT_TS_PATTERN), t.try_cast("timestamp_ntz"))


def reject_reason(text: Column | str) -> Column:
    """Why a stamp failed :func:`parse_strict_ts`: ``null``, ``empty`` or ``format``."""
    t = _col(text)
    return (F.when(t.isNull(), F.lit("null"))
            .when(F.trim(t) == "", F.lit("empty"))
            .otherwise(F.lit("format")))


def slot_fields(ts: Column | str, minutes: int = 30) -> list[Column]:
    """date, day_type, hour and minute floored to a ``minutes`` slot."""
    t = _col(ts)
    minute = (F.floor(F.minute(t) / minutes) * minutes).cast("int")
    return [F.to_date(t).alias("date"), day_type(F.to_date(t)).alias("day_type"),
            F.hour(t).alias("hour"), minute.alias("minute")]


def compact_stamp_ts(stamp: Column | str) -> Column:
    """A ``yyyyMMddHHmmss`` number as timestamp_ntz; null when not a valid time."""
    d = _col(stamp).cast("long").cast("string")
    text = F.concat(d.substr(1, 4), F.lit("-"), d.substr(5, 2), F.lit("-"), d.substr(7, 2),
                    F.lit(" "), d.substr(9, 2), F.lit(":"), d.substr(11, 2), F.lit(":"),
                    d.substr(13, 2))
    # Casting text to timestamp_ntz involves no time zone.
    return F.when(d.rlike(r"^\d{14}$"), text.try_cast("timestamp_ntz"))


def compact_stamp_date(stamp: Column | str) -> Column:
    """The date part (``stamp div 1000000`` read as yyyyMMdd); null if invalid."""
    day = F.floor(_col(stamp).cast("long") / F.lit(1000000))
    return F.try_to_date(day.cast("string"), "yyyyMMdd")


def compact_stamp_hms(stamp: Column | str) -> Column:
    """The time part ``HHmmss`` as an integer (``stamp mod 1000000``)."""
    return F.pmod(_col(stamp).cast("long"), F.lit(1000000)).cast("int")


def date_span(table: DataFrame, date: Column | str) -> DataFrame:
    """One row with ``dates``: every day from the first to the last in ``table``, null if it has none."""
    return table.agg(F.sequence(F.min(date), F.max(date)).alias("dates"))


def listed_dates(spark: SparkSession, dates: Sequence[dt.date]) -> DataFrame:
    """One row with ``dates``, as :func:`date_span` gives, for chosen days."""
    return spark.createDataFrame([(list(dates),)], "dates array<date>")


def minute_of_day(hour: Column | str, minute: Column | str) -> Column:
    return (_col(hour) * 60 + _col(minute)).cast("int")


def hhmm(minutes_of_day: Column | str) -> Column:
    """Minute of day as an ``HHMM`` integer (1440 gives 2400)."""
    m = _col(minutes_of_day)
    return (F.floor(m / 60) * 100 + F.pmod(m, F.lit(60))).cast("int")
