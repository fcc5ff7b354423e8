"""App click log: located click events, the click fact and daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.geo import locate_codes
from logweave.operators.metrics import CLICK_FACT_KEYS, count_by, distinct_other_than, pv_uv
from logweave.operators.parse import click_fields
from logweave.plans.common import geo_dimension, table
from logweave.session import stored

PREVIEW_ROWS = 20


def located_clicks(lines: DataFrame, geo: DataFrame) -> DataFrame:
    """Click lines with their fields and the province and city of the request address."""
    clicks = locate_codes(click_fields(lines), geo, "requestip", guard="length",
                          province_col="region_code", city_col="latn_code")
    return clicks.select("line_id", "day_id", "hour_id", "id", "name", "note", "channelno",
                         "imei", "requestip", "region_code", "latn_code", "querynum")


def click_events(spark: SparkSession, base: str) -> DataFrame:
    """Parse click lines into menu item, channel, device, address, query number and location."""
    return located_clicks(table(spark, base, "click_lines"), geo_dimension(spark, base))


def click_fact(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per day, hour, menu item, channel, device, address, location and query number."""
    return count_by(click_events(spark, base), CLICK_FACT_KEYS)


def daily_pv_uv(fact: DataFrame) -> DataFrame:
    """``(pv, uv, day_id)``: summed clicks and distinct devices per day."""
    return pv_uv(fact, ["day_id"], weight="cnts").select("pv", "uv", "day_id")


def click_traffic_report(spark: SparkSession, base: str, preview: bool = True) -> DataFrame:
    """Daily click page views and unique devices; prints a preview of the fact and the report."""
    fact = click_fact(spark, base)
    if preview:
        # The previews and the returned rows share the fact, so the log is parsed once.
        fact = stored(fact, "click-fact")
    report = daily_pv_uv(fact)
    if preview:
        fact.orderBy(F.desc("cnts"), *CLICK_FACT_KEYS).show(PREVIEW_ROWS, truncate=False)
        report.orderBy("day_id").show(PREVIEW_ROWS, truncate=False)
    return report


def menu_daily_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Clicks and distinct devices (other than '') per day and menu item."""
    clicks = click_fields(table(spark, base, "click_lines"))
    return clicks.groupBy("day_id", "id", "name").agg(
        F.count(F.lit(1)).alias("clicks"), distinct_other_than("imei", "").alias("devices"))


def click_counts_per_device(spark: SparkSession, base: str) -> DataFrame:
    """Number of click events per imei."""
    return count_by(click_fields(table(spark, base, "click_lines")), ["imei"], "clicks")
