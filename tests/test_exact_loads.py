"""Reloads of empty days, long histograms, strict digits and UTC text (all rows made up)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from logweave.functions.times import utc_time_text
from logweave.plans import numbers, traffic
from tests.tables import LOG_SCHEMA, RECEIVED, geo_tables, onoff_line, write_tables

DAYS = ["20240101120000", "20240102120000"]


def _onoff(spark, times, kind="0"):
    rows = [(i, RECEIVED, onoff_line(t, "dev1", kind=kind)) for i, t in enumerate(times)]
    return write_tables(spark, onoff_lines=(rows, LOG_SCHEMA), **geo_tables())


def test_reload_of_a_day_without_rows_empties_it(spark, tmp_path):
    target = str(tmp_path / "fact")
    both, one = _onoff(spark, DAYS), _onoff(spark, DAYS[:1])
    for day in ("20240101", "20240102"):
        assert traffic.onoff_fact_day_reload(spark, both, day, target).count() == 1
    assert traffic.onoff_fact_day_reload(spark, one, "20240102", target).count() == 0
    left = spark.read.parquet(target)
    assert [str(r[0]) for r in left.select("day_id").collect()] == ["20240101"]


def test_histogram_report_has_every_frequency(spark, capsys, tmp_path):
    rows = [(i, "20240101", ",".join([f"1390000{i:04d}"] * i)) for i in range(1, 131)]
    base = write_tables(spark, number_lists=(rows, "list_id long, day_id string, line string"))
    out = str(tmp_path / "histogram")
    numbers.number_frequency_report(spark, base, out=out)
    assert "distinct numbers: 130" in capsys.readouterr().out
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == [(n, 1) for n in range(1, 131)]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/New_York"])
def test_time_text_is_utc_in_any_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    seconds = int(dt.datetime(2026, 3, 8, 2, 30, 5, tzinfo=dt.timezone.utc).timestamp())
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        row = spark.range(1).select(utc_time_text(F.timestamp_seconds(F.lit(seconds)))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == "20260308023005"
