"""App on/off traffic: the located event table, the traffic fact and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.geo import locate_codes
from logweave.operators.metrics import ONOFF_FACT_KEYS, count_by, pv_uv, traffic_summary
from logweave.operators.parse import onoff_fields
from logweave.plans.common import geo_dimension, table
from logweave.plans.geography import validated_geo
from logweave.session import run_dir
from logweave.sources.files import read_parquet, write_parquet

APPROX_RSD = 0.01


def located_onoff(lines: DataFrame, geo: DataFrame) -> DataFrame:
    """On/off lines as ``(line_id, imei, day_id, hour, ip, region_code, latn_code)``."""
    return locate_codes(onoff_fields(lines), geo, "ip", guard="length",
                        province_col="region_code", city_col="latn_code")


def onoff_events(spark: SparkSession, base: str) -> DataFrame:
    """Parse on/off lines into device, day, hour and address with province and city codes."""
    return located_onoff(table(spark, base, "onoff_lines"), geo_dimension(spark, base))


def onoff_fact(events: DataFrame) -> DataFrame:
    """Lines per device, day, hour, address, province and city."""
    return count_by(events, ONOFF_FACT_KEYS)


def onoff_traffic_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build the traffic fact, store it as ``<out>/app2.parquet`` and verify the round trip.

    The summary (fact rows, page views, devices, hours) is computed before
    writing and again on the reloaded files; a difference is an error. The
    stored path must not exist yet. Returns the reloaded fact.
    """
    out = out or run_dir(spark, "onoff_traffic")
    lines = table(spark, base, "onoff_lines")
    fact = onoff_fact(located_onoff(lines, validated_geo(spark, base))).persist()
    path = f"{out}/app2.parquet"
    try:
        before = traffic_summary(fact).collect()[0]
        write_parquet(fact, path)
    finally:
        fact.unpersist()
    stored = read_parquet(spark, path)
    after = traffic_summary(stored).collect()[0]
    print(f"onoff traffic summary before={before.asDict()} after={after.asDict()}")
    if before != after:
        raise RuntimeError(f"round trip changed the fact: {before} != {after}")
    return stored


def onoff_traffic_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row: fact rows, page views, distinct devices and distinct hours of day."""
    return traffic_summary(onoff_fact(onoff_events(spark, base)))


def onoff_fact_day_reload(spark: SparkSession, base: str, day: str = "20260315",
                          target: str | None = None) -> DataFrame:
    """Recompute day ``day`` of the fact over all lines and replace only that partition.

    The target is partitioned by ``day_id`` and only that day's folder is
    overwritten, also when the day has no rows any more, so other days are
    untouched and a rerun (or a run after an interrupted one) leaves the same
    content. Returns the day's rows as stored.
    """
    target = target or run_dir(spark, "onoff_fact")
    lines = table(spark, base, "onoff_lines")
    events = located_onoff(lines, validated_geo(spark, base)).filter(F.col("day_id") == day)
    fact = onoff_fact(events)
    replace_partition(fact, target, "day_id", day)
    return spark.read.schema(fact.schema).parquet(target).filter(F.col("day_id") == day).select(*ONOFF_FACT_KEYS,
                                                                             "cnts")


def replace_partition(df: DataFrame, target: str, column: str, value: str) -> None:
    """Make ``df``, all of one ``column`` value and maybe empty, the content of its partition."""
    df.drop(column).write.mode("overwrite").parquet(f"{target}/{column}={value}")


def province_hourly_uv(spark: SparkSession, base: str) -> DataFrame:
    """Page views and distinct devices per day, hour and province."""
    return pv_uv(onoff_events(spark, base), ["day_id", "hour", "region_code"])


def hourly_traffic_profile(spark: SparkSession, base: str) -> DataFrame:
    """Lines and distinct devices per hour of day, over all days."""
    events = onoff_fields(table(spark, base, "onoff_lines"))
    return pv_uv(events, ["hour"], pv="lines", uv="devices")


def approx_daily_uv(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct devices (HyperLogLog++) and exact lines per day."""
    return onoff_fields(table(spark, base, "onoff_lines")).groupBy("day_id").agg(
        F.approx_count_distinct("imei", APPROX_RSD).alias("uv_estimate"),
        F.count(F.lit(1)).alias("pv"))


def approx_province_uv(spark: SparkSession, base: str) -> DataFrame:
    """Exact lines and approximate distinct devices (HyperLogLog++) per province."""
    return onoff_events(spark, base).groupBy("region_code").agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct("imei", APPROX_RSD).alias("uv_estimate"))
