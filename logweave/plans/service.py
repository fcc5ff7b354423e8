"""The service as a whole: key figures over all of its logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.fields import first_group, keyed_field
from logweave.functions.times import parse_compact_time, parse_time_text, utc_day
from logweave.operators import api as A
from logweave.operators.parse import (
    CLICK_PATTERNS, api_fields, click_text, onoff_events_or_null,
)
from logweave.plans.common import table

# The first bracketed time of an access line, with its offset from UTC.
ACCESS_TIME = r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]"
# Counted kinds of lines: all app logs, and the access log by site.
KINDS = ["app_events", "clicks", "api_requests", "searches", "short_hits", "portal_hits"]


def access_time(line: Column) -> Column:
    """When an access line was logged; NULL without a bracketed time or with an impossible one."""
    return F.try_to_timestamp(first_group(line, ACCESS_TIME), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def daily_service_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines of each log and distinct devices over all logs, for each UTC day.

    Every line counts; those without a valid time share the day ``none``. Each log is read once.
    """
    line = F.col("line")
    click, api = click_text(line), api_fields(table(spark, base, "api_lines"), keep=["line"],
                                              keys=[*A.DEVICE_KEYS, "logid", "requesttime"])
    logs = [
        onoff_events_or_null(table(spark, base, "onoff_lines"), keep=()).select(
            F.lit("app_events"), "event_time", "imei"),
        table(spark, base, "click_lines").select(
            F.lit("clicks"), parse_compact_time(first_group(click, CLICK_PATTERNS["logid"])),
            first_group(click, CLICK_PATTERNS["imei"])),
        api.select(F.lit("api_requests"), parse_compact_time(
            A.event_text(F.col("logid"), F.col("requesttime"), line)), A.device_id()),
        table(spark, base, "search_lines").select(
            F.lit("searches"), parse_time_text(keyed_field(line, "requesttime")),
            keyed_field(line, "imei")),
        table(spark, base, "access_lines").select(
            F.concat("site", F.lit("_hits")), access_time(line), F.lit("")),
    ]
    rows = logs[0].toDF("kind", "time", "device")
    for log in logs[1:]:
        rows = rows.union(log)
    day = F.coalesce(utc_day(F.col("time")), F.lit("none"))
    device = F.when(~F.col("device").isin("", "noimei"), F.col("device"))
    return rows.select(day.alias("day_id"), "kind", device.alias("device")).groupBy("day_id").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in KINDS],
        F.count_distinct("device").alias("active_devices"))
