"""Event-time parsing for logid-stamped lines.

Times are ``yyyyMMddHHmmss`` text with one-second precision and no zone; they
are read as UTC independently of the session time zone, and impossible dates
or times yield NULL rather than a lenient roll-over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_compact_time(text: Column) -> Column:
    """UTC timestamp of the first 14 characters of ``text``; NULL if shorter or impossible.

    The fields are checked with integer arithmetic (month, day within the
    month's length, hour, minute, second) and the instant is built from the
    day number, which keeps the expression cheap and inside generated code.
    """
    s = F.substring(text, 1, 14)

    def part(pos: int, n: int) -> Column:
        return F.substring(s, pos, n).try_cast("int")

    year, month, day, hour, minute, sec = (part(1, 4), part(5, 2), part(7, 2), part(9, 2),
                                           part(11, 2), part(13, 2))
    digits = (F.length(text) >= 14) & s.rlike("^[0-9]{14}$")
    month_ok = digits & month.between(1, 12) & (year >= 1)
    month_len = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    valid = (F.when(month_ok, day.between(F.lit(1), month_len)).otherwise(F.lit(False))
             & (hour < 24) & (minute < 60) & (sec < 60))
    date = F.make_date(year, month, day)
    seconds = (F.unix_date(date).cast("long") * 86400 + hour * 3600 + minute * 60 + sec)
    return F.when(valid, F.timestamp_seconds(seconds))


def parse_time_text(text: Column) -> Column:
    """UTC timestamp of text that is exactly ``yyyy-MM-dd HH:mm:ss``; NULL for any other."""
    exact = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(exact, parse_compact_time(F.translate(text, "-: ", "")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_day(ts: Column) -> Column:
    """``yyyyMMdd`` text of a timestamp's UTC calendar date."""
    return F.date_format(utc_date(ts), "yyyyMMdd")


def utc_time_text(ts: Column) -> Column:
    """``yyyyMMddHHmmss`` text of a timestamp in UTC.

    It is put together from the epoch seconds, so an hour that the session time
    zone skips or repeats is written like any other.
    """
    second = F.pmod(F.unix_seconds(ts), F.lit(86400))
    parts = [F.floor(second / 3600), F.floor(second / 60) % 60, second % 60]
    return F.concat(utc_day(ts), *[F.lpad(n.cast("string"), 2, "0") for n in parts])
