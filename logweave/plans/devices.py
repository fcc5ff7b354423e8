"""Device activity from the app on/off log: events, dwell, logins, sessions, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.times import utc_date, utc_day, utc_time_text
from logweave.operators import sessions as S
from logweave.operators.geo import UNKNOWN_CODE, locate_codes
from logweave.operators.metrics import count_by
from logweave.operators.parse import (
    device_events as parse_device_events, drop_exit_events, event_type, keep_lines,
    kept_device_events, request_ip, with_device_event,
)
from logweave.plans.clicks import click_counts_per_device
from logweave.plans.common import geo_dimension, table
from logweave.session import run_dir, stored
from logweave.sources.files import read_delimited, write_tuples


def _onoff(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "onoff_lines")


def device_events(spark: SparkSession, base: str) -> DataFrame:
    """Each on/off line's device and event time; lines without a valid logid time yield nothing."""
    return parse_device_events(_onoff(spark, base))


def event_dwell(spark: SparkSession, base: str) -> DataFrame:
    """Per-event seconds until the same device's next event, when under 600 (exit events dropped)."""
    return S.event_dwell(kept_device_events(_onoff(spark, base)))


def online_time(spark: SparkSession, base: str) -> DataFrame:
    """Logins and online seconds per device (exit events dropped)."""
    return S.session_summary(kept_device_events(_onoff(spark, base)))


def online_time_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write per-event detail and per-device summary text, sorted by device; return the summary.

    ``<out>/detail`` holds ``imei,yyyyMMddHHmmss,dwell`` rows and ``<out>/sum``
    holds ``imei,logins,online_seconds`` rows. Existing folders are an error.
    The returned rows are read back from ``<out>/sum``.
    """
    out = out or run_dir(spark, "online_time")
    # Both outputs derive from the same per-second neighbours: compute them once.
    s = S.neighbours(kept_device_events(_onoff(spark, base))).persist()
    try:
        detail = S.dwell_rows(s).select(
            "imei", utc_time_text(F.col("event_time")).alias("t"), "dwell_seconds")
        write_tuples(detail.orderBy("imei", "t"), f"{out}/detail")
        write_tuples(S.summary_rows(s).orderBy("imei"), f"{out}/sum")
    finally:
        s.unpersist()
    return read_delimited(spark, f"{out}/sum", ["imei", "logins", "online_seconds"], ",",
                          {"logins": "long", "online_seconds": "long"})


def anchored_online_time(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Logins and time measured from the start of the current login (exit events included).

    Rows are also written as ``imei,logins,total_seconds`` text under ``out``.
    """
    out = out or run_dir(spark, "anchored_online_time")
    events = parse_device_events(keep_lines(_onoff(spark, base), ["logid", "imei"]), keep=())
    result = S.anchored_sessions(events)
    write_tuples(result.orderBy("imei"), out)
    return read_delimited(spark, out, ["imei", "logins", "total_seconds"], ",",
                          {"logins": "long", "total_seconds": "long"})


def device_timelines(spark: SparkSession, base: str) -> DataFrame:
    """Each device's event times in ascending order, duplicates kept, exit events excluded."""
    return S.timelines(kept_device_events(_onoff(spark, base))).orderBy("imei")


def device_sessions(spark: SparkSession, base: str) -> DataFrame:
    """One row per login session (gap of 600 s or more starts a new one), exit events excluded."""
    return S.sessions(kept_device_events(_onoff(spark, base)))


def device_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per device and UTC day: events, logins and online seconds, each day on its own."""
    act = S.daily_activity(kept_device_events(_onoff(spark, base)))
    return act.select("imei", F.date_format(F.date_from_unix_date(F.col("_d").cast("int")),
                                            "yyyyMMdd").alias("day_id"),
                      "events", "logins", "online_seconds")


def device_first_last_seen(spark: SparkSession, base: str) -> DataFrame:
    """First and last event, number of events and active UTC days per device."""
    ev = parse_device_events(_onoff(spark, base), keep=())
    return ev.groupBy("imei").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct(utc_date(F.col("event_time"))).alias("active_days"))


def _device_days(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (device, UTC day) pairs of all device events, device '' excluded."""
    ev = parse_device_events(_onoff(spark, base), keep=()).filter(F.col("imei") != "")
    return ev.select("imei", utc_date(F.col("event_time")).alias("day")).distinct()


def new_devices_daily(spark: SparkSession, base: str) -> DataFrame:
    """Active, new and returning devices per UTC day (a device is new on its first day)."""
    days = _device_days(spark, base)
    first = F.min("day").over(Window.partitionBy("imei"))
    out = days.withColumn("first_day", first).groupBy("day").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("day") == F.col("first_day")).alias("new_devices"))
    return out.select(F.date_format("day", "yyyyMMdd").alias("day_id"), "active",
                      F.col("new_devices").cast("long"),
                      (F.col("active") - F.col("new_devices")).cast("long").alias("returning"))


def daily_retention(spark: SparkSession, base: str) -> DataFrame:
    """For each first-seen-day cohort, devices active again k days later."""
    days = _device_days(spark, base)
    dated = days.withColumn("cohort", F.min("day").over(Window.partitionBy("imei"))).withColumn(
        "day_offset", F.datediff("day", "cohort"))
    ret = dated.groupBy("cohort", "day_offset").agg(F.count(F.lit(1)).alias("retained"))
    # Every device of a cohort is active on the cohort's own day.
    size = F.max(F.when(F.col("day_offset") == 0, F.col("retained"))).over(
        Window.partitionBy("cohort"))
    return ret.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyyMMdd").alias("cohort_day"),
        F.col("day_offset").cast("int"), "cohort_size", "retained")


def onoff_type_daily(spark: SparkSession, base: str) -> DataFrame:
    """App starts, heartbeats and exits (by escaped type value) per UTC day, with devices."""
    ev = with_device_event(_onoff(spark, base), keep=("line",)).select(
        "imei", utc_day(F.col("event_time")).alias("day_id"), event_type(F.col("line")).alias(
            "type"))
    return ev.groupBy("day_id", "type").agg(F.count(F.lit(1)).alias("lines"),
                                            F.count_distinct("imei").alias("devices"))


def late_arrivals(spark: SparkSession, base: str, late_seconds: int = 3600) -> DataFrame:
    """Per event day: lines, lines arriving over an hour late, and the largest delay."""
    ev = with_device_event(_onoff(spark, base), keep=("received_at",))
    delay = F.unix_seconds("received_at") - F.unix_seconds("event_time")
    return (ev.select(utc_day(F.col("event_time")).alias("day_id"), delay.alias("delay"))
            .groupBy("day_id").agg(F.count(F.lit(1)).alias("lines"),
                                   F.count_if(F.col("delay") > late_seconds).alias("late_lines"),
                                   F.max("delay").cast("long").alias("max_delay_seconds")))


GAP_QUANTILES = (0.5, 0.9, 0.99)


def approx_gap_quantiles(spark: SparkSession, base: str, accuracy: int = 10000,
                         quantiles: tuple[float, float, float] = GAP_QUANTILES) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-device gaps between events.

    Repeated events of one second only add gaps of 0, so the gaps are the
    ``Z`` zeros of repeated seconds followed by the ``M`` gaps between distinct
    seconds (all positive). A quantile whose rank falls among the zeros is 0;
    otherwise it is the matching quantile of the distinct-second gaps, taken
    with ``percentile_approx``. Nothing is expanded per event.
    """
    s = S.neighbours(kept_device_events(_onoff(spark, base))).persist()
    try:
        zeros, gaps_n = s.agg(F.sum(F.col("_n") - 1), F.count("_next")).first()
        zeros, gaps_n = int(zeros or 0), int(gaps_n or 0)
        total = zeros + gaps_n
        values: list[float | None] = [None] * len(quantiles)
        inner = [(i, (q * total - zeros) / gaps_n) for i, q in enumerate(quantiles)
                 if total and q * total > zeros]
        for i, q in enumerate(quantiles):
            if total and q * total <= zeros:
                values[i] = 0.0
        if inner:
            qs = [min(1.0, max(0.0, q)) for _, q in inner]
            row = s.filter(F.col("_next").isNotNull()).agg(F.percentile_approx(
                (F.col("_next") - F.col("_t")).cast("double"), qs, accuracy)).first()[0]
            for (i, _), v in zip(inner, row):
                values[i] = float(v)
    finally:
        s.unpersist()
    return spark.createDataFrame([tuple(values)], "p50 double, p90 double, p99 double")


def device_event_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of device events per imei (all on/off lines, no type filter)."""
    return count_by(parse_device_events(_onoff(spark, base), keep=()), ["imei"], "onoff_events")


def province_online_time(spark: SparkSession, base: str) -> DataFrame:
    """Online seconds, events and devices per province of the event's request address.

    Dwell is computed as for event dwell; when several events share a second,
    the second's dwell is attributed to its last line (largest ``line_id``).
    """
    lines = drop_exit_events(keep_lines(_onoff(spark, base), ["logid", "imei"]))
    ev = with_device_event(lines, keep=("line_id", "line")).select(
        "line_id", "imei", "event_time", request_ip(F.col("line")).alias("ip"))
    ev = locate_codes(ev, geo_dimension(spark, base), "ip", guard="length")
    # Both results come from these counts, so the log is parsed and located once.
    placed = stored(ev.groupBy("imei", F.unix_seconds("event_time").alias("_t"), "province_code")
                    .agg(F.count(F.lit(1)).alias("_n"), F.max("line_id").alias("_line")),
                    "province-seconds")
    per_sec = placed.groupBy("imei", "_t").agg(
        F.sum("_n").alias("_n"), F.max_by("province_code", "_line").alias("_last_prov"))
    dwell = S.with_neighbours(per_sec, "imei")
    g = F.col("_next") - F.col("_t")
    online = dwell.groupBy(F.col("_last_prov").alias("province_code")).agg(
        F.sum(F.when(F.col("_next").isNotNull() & (g < S.LOGIN_GAP), g).otherwise(0))
        .cast("long").alias("online_seconds"))
    counts = placed.groupBy("province_code").agg(F.count_distinct("imei").alias("devices"),
                                                 F.sum("_n").alias("events"))
    return (counts.join(online, "province_code", "left")
            .select("province_code", "devices", "events",
                    F.coalesce("online_seconds", F.lit(0)).cast("long").alias("online_seconds")))


def device_province_stays(spark: SparkSession, base: str) -> DataFrame:
    """History of each device's province, with the time each stay began and ended.

    Events without a device or outside every known province are left out and end no stay.
    """
    ev = with_device_event(_onoff(spark, base), keep=("line",)).filter(F.col("imei") != "").select(
        "imei", "event_time", request_ip(F.col("line")).alias("ip"))
    placed = locate_codes(ev, geo_dimension(spark, base), "ip", guard="length").filter(
        F.col("province_code") != UNKNOWN_CODE)
    return S.stays(placed, "province_code")


def cross_log_devices(spark: SparkSession, base: str) -> DataFrame:
    """Devices (other than '') seen in both the on/off and the click log, with both counts."""
    onoff = device_event_counts(spark, base).filter(F.col("imei") != "")
    clicks = click_counts_per_device(spark, base).filter(F.col("imei") != "")
    return onoff.join(clicks, "imei").select("imei", "onoff_events", "clicks")


def device_hourly_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Events and distinct devices per UTC weekday (1 = Monday) and hour, for capacity planning.

    Every on/off line with a device event counts (no type filter, device ''
    included).
    """
    ev = parse_device_events(_onoff(spark, base), keep=())
    secs = F.unix_seconds("event_time")
    weekday = ((F.dayofweek(utc_date(F.col("event_time"))) + 5) % 7 + 1).cast("int")
    hour = F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("int")
    return ev.groupBy(weekday.alias("weekday"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("imei").alias("devices"))
