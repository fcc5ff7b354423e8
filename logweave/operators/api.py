"""API request cleaning: event time, device, codes, phone numbers, location, rejection.

Every cleaning rule is a column expression over the extracted fields; the
rejection reason is computed in the same projection, so accepted and
rejected lines come out of one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.fields import all_digits
from logweave.functions.phone import accepted_number, strip_hyphens
from logweave.operators.geo import locate_codes
from logweave.operators.parse import api_fields

TIME_STRIP = "-: "
# Device keys in order of preference.
DEVICE_KEYS = ["imei", "ashwid", "client_mark_id"]
CLEAN_COLUMNS = ["line_id", "day_id", "hour_id", "min_id", "sec_id", "requestip", "channelno",
                 "imei", "imsi", "latn_code", "region_code", "querynum", "subjectnum",
                 "requesttype", "responsecode"]
REJECT_MARK = "return"


def event_text(logid: Column, requesttime: Column, line: Column) -> Column:
    """The text the event time is sliced from, or NULL when the line has no time.

    A logid longer than 9 characters wins; a missing logid defers to the
    request time; otherwise a line starting with ``20`` is used. Request time
    and line are stripped of hyphens, colons and spaces. Fewer than 14
    characters means no time.
    """
    chosen = (F.when(F.length(logid) > 9, logid)
              .when((logid == "nologid") & (requesttime != "norequesttime"),
                    F.translate(requesttime, TIME_STRIP, ""))
              .when(line.startswith("20"), F.translate(line, TIME_STRIP, "")))
    return F.when(F.length(chosen) >= 14, chosen)


def with_event_time(fields: DataFrame, line: str = "line") -> DataFrame:
    """Add ``day_id``, ``hour_id``, ``min_id``, ``sec_id`` (NULL when there is no time)."""
    t = event_text(F.col("logid"), F.col("requesttime"), F.col(line))
    return (fields.withColumn("_time", t)
            .withColumn("day_id", F.substring("_time", 1, 8))
            .withColumn("hour_id", F.substring("_time", 9, 2))
            .withColumn("min_id", F.substring("_time", 11, 2))
            .withColumn("sec_id", F.substring("_time", 13, 2))
            .drop("_time"))


def phone_raw(requesttype: Column, number_id: Column, subject: Column) -> Column:
    """The looked-up number before validation: ``id`` for type 64, else ``subjectNum``."""
    raw = F.when(requesttype == "64", F.when(number_id != "noid", number_id)).otherwise(
        F.when(subject != "nosubjectNum", subject))
    return strip_hyphens(raw)


def device_id() -> Column:
    """First present of imei, ashwid, client_mark_id (empty counts as present), else ``noimei``."""
    cols = [F.when(F.col(k) != "no" + k, F.col(k)) for k in DEVICE_KEYS]
    return F.coalesce(*cols, F.lit("noimei"))


def channel_code(c: Column) -> Column:
    return F.when(all_digits(c) | (c == "client"), c).otherwise(F.lit("nochannelno"))


def request_type(c: Column) -> Column:
    return F.when(all_digits(c), c).otherwise(F.lit("norequesttype"))


def classify_requests(lines: DataFrame, geo: DataFrame) -> DataFrame:
    """Every API line with its cleaned columns and ``reason`` (NULL when accepted).

    Reasons, first that applies: ``no_time``, ``bad_number``, ``return_marker``
    (some output field contains ``return``). Location uses the dotted-quad guard.
    """
    f = api_fields(lines, keep=["line_id", "line"])
    f = with_event_time(f)
    raw = phone_raw(F.col("requesttype"), F.col("id"), F.col("subjectnum"))
    f = f.select(
        "line_id", "line", "day_id", "hour_id", "min_id", "sec_id", "requestip",
        channel_code(F.col("channelno")).alias("channelno"),
        device_id().alias("imei"), "imsi", "querynum",
        accepted_number(raw).alias("subjectnum"),
        request_type(F.col("requesttype")).alias("requesttype"), "responsecode")
    f = locate_codes(f, geo, "requestip", guard="pattern", province_col="region_code",
                     city_col="latn_code")
    marked = F.lit(False)
    for c in CLEAN_COLUMNS[1:]:
        marked = marked | F.coalesce(F.col(c).contains(REJECT_MARK), F.lit(False))
    reason = (F.when(F.col("day_id").isNull(), F.lit("no_time"))
              .when(F.col("subjectnum").isNull(), F.lit("bad_number"))
              .when(marked, F.lit("return_marker")))
    return f.withColumn("reason", reason)


def accepted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select("line_id", "line", "reason")
