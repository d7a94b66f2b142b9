"""Time, period and rounding expressions, all native Spark columns.

Event time is epoch milliseconds (a double on the wire, sometimes in exponent
form); sync time is an ISO string in one of three layouts.  Days and months are
taken in India time (+05:30); ISO weeks are numbered ``yyyy7ww``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset of the reporting time zone (+05:30) in milliseconds.
IST_OFFSET_MS = 19_800_000
DAY_MS = 86_400_000


def r2(c: Column) -> Column:
    """Round half-up to two places."""
    return F.round(c, 2)


def ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0 or null."""
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(num / den)


def event_ms(ets: Column) -> Column:
    """Epoch-ms double to long; null unless positive."""
    return F.when(ets > 0, ets.cast("long"))


def parse_iso_ms(s: Column) -> Column:
    """ISO time with an offset (with or without millis), else its first 19
    characters read as UTC, to epoch ms; null when nothing parses."""
    def p(text: Column, fmt: str) -> Column:
        return F.try_to_timestamp(text, F.lit(fmt))

    head = F.concat(F.substring(s, 1, 19), F.lit("+0000"))
    ts = F.coalesce(
        p(s, "yyyy-MM-dd'T'HH:mm:ss.SSSZ"),
        p(s, "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"),
        p(s, "yyyy-MM-dd'T'HH:mm:ssZ"),
        p(s, "yyyy-MM-dd'T'HH:mm:ssXXX"),
        p(head, "yyyy-MM-dd'T'HH:mm:ssZ"),
        p(head, "yyyy-MM-dd HH:mm:ssZ"),
    )
    return F.unix_millis(ts)


def local_day(ms: Column, offset_ms: int = IST_OFFSET_MS) -> Column:
    """Calendar date of an epoch-ms instant at a fixed offset."""
    return F.date_from_unix_date(F.floor((ms + F.lit(offset_ms)) / F.lit(DAY_MS)).cast("int"))


def utc_day(ms: Column) -> Column:
    return local_day(ms, 0)


def local_hour(ms: Column, offset_ms: int = IST_OFFSET_MS) -> Column:
    return F.pmod(F.floor((ms + F.lit(offset_ms)) / F.lit(3_600_000)), F.lit(24)).cast("int")


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def day_code(day: Column) -> Column:
    """yyyyMMdd as an int."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def week_code(day: Column) -> Column:
    """ISO week as yyyy7ww (2026 week 53 is 2026753)."""
    return (F.extract(F.lit("YEAROFWEEK"), day) * 1000 + 700 + F.weekofyear(day)).cast("int")


def month_code(day: Column) -> Column:
    return (F.year(day) * 100 + F.month(day)).cast("int")


def period_rows(day: Column) -> Column:
    """Array of (grain, period) structs for day, week, month and all time."""
    def one(grain: str, code: Column) -> Column:
        return F.struct(F.lit(grain).alias("grain"), code.alias("period"))

    return F.array(
        one("day", day_code(day)),
        one("week", week_code(day)),
        one("month", month_code(day)),
        one("all", F.lit(0)),
    )


def local_periods(ms: Column) -> Column:
    """One row for each period of the +05:30 day of ``ms``. In place of ``local_day`` it makes a daily cube one of all periods."""
    return F.explode(period_rows(local_day(ms)))


def period_last_day(grain: Column, period: Column) -> Column:
    """Last calendar day of a day, week (Sunday) or month period code."""
    d = F.to_date(period.cast("string"), "yyyyMMdd")
    m = F.last_day(F.to_date(period.cast("string"), "yyyyMM"))
    # ISO week: Monday of week 1 is the Monday on or before 4 January.
    year = F.floor(period / 1000).cast("int")
    week = (period % 100).cast("int")
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    monday1 = F.date_sub(jan4, (F.dayofweek(jan4) + 5) % 7)
    w = F.date_add(monday1, (week - 1) * 7 + 6)
    return (F.when(grain == "day", d).when(grain == "week", w)
            .when(grain == "month", m))
