"""Parsers that turn tables of raw log lines into tables of columns.

Every parser is a projection of native expressions (substring tests, regular
expressions, slices), so a parser plus the filters in front of it compiles to
one whole-stage-codegen span directly over the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.fields import first_group, keyed_field, select_once
from logweave.functions.ip import DASHED_IP_PATTERN, LOOSE_IP_PATTERN, REQUEST_IP_PATTERN
from logweave.functions.times import parse_compact_time

# App on/off lines: the plain "logid" digit run and the escaped imei value.
LOGID_PATTERN = r'"logid":"([0-9]+)",'
IMEI_PATTERN = r'\\"imei\\":\\"([A-Za-z0-9]+)\\"'
TYPE_PATTERN = r'\\"type\\":\\"(.*?)\\"'
# The escaped pair that marks an exit event.
EXIT_MARK = '\\"type\\":\\"3\\"'

# Click lines after quotes, backslashes, '{' and tabs are deleted.
CLICK_PATTERNS = {
    "logid": r"logid:(\d+),",
    "id": r"ID:([A-Za-z0-9]+),",
    "name": r"NAME:(.+),NOTE",
    "note": r"NOTE:(.+),channelno",
    "channelno": r"channelno:(\d+),",
    "imei": r"imei:([a-zA-Z0-9]+),",
    "querynum": r"queryNum:(\d?)},",
    "requestip": r"requestip:(\d+\.\d+\.\d+\.\d+),",
}

# Keys of API request lines, with their output column names.
API_KEYS = ["logid", "requesttime", "requesttype", "requestip", "responsecode", "imei",
            "ashwid", "client_mark_id", "channelno", "id", "subjectNum", "queryNum", "imsi"]

# Search request fields: output column name and the key it is taken from.
SEARCH_FIELDS = [
    ("mphone", "mobileNO"), ("start", "start"), ("resultcount", "resultCount"),
    ("phonev", "phoneVersion"), ("imei", "imei"), ("px", "poiX"), ("py", "poiY"),
    ("imsi", "imsi"), ("code", "code"), ("ccode", "cityCode"), ("chlno", "channelno"),
    ("ip", "requestip"), ("reqtime", "requesttime"), ("reqtype", "requesttype"),
    ("respcode", "responsecode"),
]

# Short-link redirect: the path of a GET answered with 302.
REDIRECT_PATH_PATTERN = r'GET /(.+) HTTP/1.1" 302'


def keep_lines(lines: DataFrame, needles: list[str], col: str = "line") -> DataFrame:
    """Keep rows whose ``col`` contains every needle (case-sensitive substrings)."""
    cond = F.lit(True)
    for n in needles:
        cond = cond & F.col(col).contains(n)
    return lines.filter(cond)


def drop_exit_events(lines: DataFrame, col: str = "line") -> DataFrame:
    """Drop on/off lines that carry the escaped exit pair ``\\"type\\":\\"3\\"``."""
    return lines.filter(~F.col(col).contains(EXIT_MARK))


def onoff_events_or_null(lines: DataFrame, keep: tuple[str, ...] = ("line_id",),
                         col: str = "line") -> DataFrame:
    """``keep`` columns plus ``imei`` and ``event_time`` of every on/off line.

    ``imei`` is the first escaped imei whose value is ASCII letters or digits,
    else ``''``; ``event_time`` is the first 14 logid characters read as UTC, or
    NULL without a logid, with a shorter one, or with an impossible time.
    """
    line = F.col(col)
    parsed = select_once(lines, *[F.col(c) for c in keep],
                         first_group(line, IMEI_PATTERN).alias("imei"),
                         first_group(line, LOGID_PATTERN).alias("_logid"))
    return select_once(parsed, *[F.col(c) for c in keep], F.col("imei"),
                       parse_compact_time(F.col("_logid")).alias("event_time"))


def with_device_event(lines: DataFrame, keep: tuple[str, ...] = ("line_id",),
                      col: str = "line") -> DataFrame:
    """``keep`` columns plus ``imei`` and ``event_time``, for lines that yield an event.

    Lines without a valid time yield nothing.
    """
    return onoff_events_or_null(lines, keep, col).filter(F.col("event_time").isNotNull())


def device_events(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``keep`` columns (``line_id`` by default), ``imei`` and ``event_time`` for every
    on/off line that yields a device event."""
    return with_device_event(lines, keep)


def kept_device_events(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(imei, event_time)`` of lines holding ``logid`` and ``imei`` that are not exit events."""
    return device_events(drop_exit_events(keep_lines(lines, ["logid", "imei"])), keep)


def event_type(line: Column) -> Column:
    """The escaped ``type`` value of an on/off line, else ``''``."""
    return first_group(line, TYPE_PATTERN)


def request_ip(line: Column) -> Column:
    return first_group(line, REQUEST_IP_PATTERN)


def onoff_fields(lines: DataFrame) -> DataFrame:
    """On/off lines holding imei, logid and requestip as ``(line_id, imei, day_id, hour, ip)``.

    Tabs are deleted first; day and hour are logid characters 1-8 and 9-10 as
    text, without date checks. Lines whose logid is missing or shorter than 10
    characters are dropped.
    """
    raw = F.col("line")
    cleaned = (keep_lines(lines, ["imei", "logid", "requestip"])
               .select("line_id", F.when(raw.contains("\t"), F.translate(raw, "\t", ""))
                       .otherwise(raw).alias("_clean")))
    line = F.col("_clean")
    return (select_once(cleaned, F.col("line_id"), first_group(line, IMEI_PATTERN).alias("imei"),
                        first_group(line, LOGID_PATTERN).alias("_logid"),
                        request_ip(line).alias("ip"))
            .filter(F.length("_logid") >= 10)
            .select("line_id", "imei", F.substring("_logid", 1, 8).alias("day_id"),
                    F.substring("_logid", 9, 2).alias("hour"), "ip"))


def click_text(line: Column) -> Column:
    """A click line without double quotes, backslashes, '{' and tabs, as its patterns expect."""
    return F.translate(line, '"\\{\t', "")


def click_fields(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``keep`` columns and the click fields of click lines holding imei, logid and requestip.

    '}' is kept, so the patterns rely on the key order of the click payload. Lines
    whose logid has fewer than 10 characters are dropped.
    """
    cleaned = (keep_lines(lines, ["imei", "logid", "requestip"])
               .select(*keep, click_text(F.col("line")).alias("_text")))
    text = F.col("_text")
    cols = {k: first_group(text, p) for k, p in CLICK_PATTERNS.items()}
    return (select_once(cleaned, *[F.col(c) for c in keep], *[c.alias(k) for k, c in cols.items()])
            .filter(F.length("logid") >= 10)
            .select(*keep, F.substring("logid", 1, 8).alias("day_id"),
                    F.substring("logid", 9, 2).alias("hour_id"), "id", "name", "note",
                    "channelno", "imei", "requestip", "querynum", "logid"))


def api_fields(lines: DataFrame, keep: list[str] | None = None,
               keys: list[str] | None = None) -> DataFrame:
    """One column per API key (lower-case names), taken from the outer or escaped JSON.

    ``keys`` names the keys that the caller needs (all by default): each one costs regular
    expressions on every line, and unused ones are not pruned.
    """
    line = F.col("line")
    return select_once(lines, *[F.col(c) for c in (keep or ["line_id"])],
                       *[keyed_field(line, k).alias(k.lower()) for k in (keys or API_KEYS)])


def search_fields(lines: DataFrame) -> DataFrame:
    """The 15 search-request fields of every search line; no line is filtered out."""
    line = F.col("line")
    return lines.select("line_id", *[keyed_field(line, k).alias(c) for c, k in SEARCH_FIELDS])


def redirect_hits(access: DataFrame) -> DataFrame:
    """Short-link lines holding ``GET`` and ``302`` as ``(line_id, ip, types)``.

    ``types`` is the greedy path of ``GET /<path> HTTP/1.1" 302`` (else ``''``),
    so a 302 byte count on a 200 answer keeps the line with an empty path.
    """
    line = F.col("line")
    return (keep_lines(access.filter(F.col("site") == "short"), ["GET", "302"])
            .select("line_id", first_group(line, LOOSE_IP_PATTERN).alias("ip"),
                    first_group(line, REDIRECT_PATH_PATTERN).alias("types")))


def class0_redirects(access: DataFrame) -> DataFrame:
    """Short-link lines holding ``GET /0`` and ``302`` with their dashed client address."""
    return (keep_lines(access.filter(F.col("site") == "short"), ["GET /0", "302"])
            .select("line_id", dashed_ip(F.col("line")).alias("ip")))


def dashed_ip(line: Column) -> Column:
    """Client address written as ``- a.b.c.d - -``, else ``''``."""
    return first_group(line, DASHED_IP_PATTERN)


def first_token(line: Column) -> Column:
    """Text before the first space (the client of portal access lines)."""
    return F.substring_index(line, " ", 1)


def prefix_client(line: Column) -> Column:
    """Text before the first ``- -`` with spaces and hyphens removed."""
    return F.translate(F.substring_index(line, "- -", 1), " -", "")
