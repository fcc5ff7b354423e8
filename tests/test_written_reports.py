"""What the reports write and print, and how often they read the log (all rows made up)."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from logweave.plans import devices, numbers, traffic
from tests.tables import LOG_SCHEMA, RECEIVED, geo_tables, onoff_line, write_tables


@pytest.fixture(scope="module")
def base(spark):
    times = [("B2", "20240101235900"), ("A1", "20240102000100"), ("B2", "20240102000200"),
             ("A1", "20240101080000"), ("B2", "20240102000200"), ("A1", "20240101080500")]
    rows = [(i, RECEIVED, onoff_line(t, imei)) for i, (imei, t) in enumerate(times)]
    return write_tables(spark, onoff_lines=(rows, LOG_SCHEMA), **geo_tables())


def test_online_time_report_writes_sorted_detail_once(spark, base, tmp_path):
    out = str(tmp_path / "online")
    summary = devices.online_time_report(spark, base, out)
    assert sorted(map(tuple, summary.collect())) == [("A1", 2, 300), ("B2", 1, 180)]
    files = sorted((tmp_path / "online" / "detail").glob("part-*"))
    lines = [line for file in files for line in file.read_text().splitlines()]
    assert [line.rsplit(",", 1)[0] for line in lines] == [
        "A1,20240101080000", "A1,20240101080500", "A1,20240102000100",
        "B2,20240101235900", "B2,20240102000200", "B2,20240102000200"]
    assert [int(line.rsplit(",", 1)[1]) for line in lines] == [300, 0, 0, 180, 0, 0]
    with pytest.raises(AnalysisException, match="exists"):
        devices.online_time_report(spark, base, out)


def test_onoff_traffic_load_keeps_an_existing_fact(spark, base, tmp_path):
    out = str(tmp_path / "traffic")
    first = sorted(map(tuple, traffic.onoff_traffic_load(spark, base, out).collect()))
    with pytest.raises(AnalysisException, match="exists"):
        traffic.onoff_traffic_load(spark, base, out)
    assert sorted(map(tuple, spark.read.parquet(f"{out}/app2.parquet").collect())) == first


def test_number_report_prints_distinct_count_and_histogram(spark, capsys):
    rows = [(1, "20240101", "13900000001,13900000002,13900000001"), (2, "20240101", "13900000003")]
    base = write_tables(spark, number_lists=(rows, "list_id long, day_id string, line string"))
    numbers.number_frequency_report(spark, base)
    printed = capsys.readouterr().out.replace(" ", "")
    assert "distinctnumbers:3" in printed and "|1|2|" in printed and "|2|1|" in printed


def test_jobs_read_the_log_once(spark, base):
    def plan(job):
        return job(spark, base)._jdf.queryExecution().executedPlan().toString()

    for job in (devices.online_time, devices.device_sessions, devices.new_devices_daily,
                devices.daily_retention):
        assert plan(job).count("FileScan parquet") == 1
    # Both results of this one come from counts that it stored.
    assert "line:string" not in plan(devices.province_online_time)
