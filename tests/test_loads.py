"""Load jobs: partition-scoped reloads, idempotent reruns and refusal of invalid range tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logweave.plans import traffic
from tests.tables import LOG_SCHEMA, RECEIVED, geo_tables, onoff_line, write_tables


def test_day_reload_replaces_only_its_partition(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/fact"
    first = traffic.onoff_fact_day_reload(spark, base, day="20260310", target=target)
    other = sorted(tuple(r) for r in first.collect())
    day = sorted(tuple(r) for r in traffic.onoff_fact_day_reload(
        spark, base, day="20260315", target=target).collect())
    again = sorted(tuple(r) for r in traffic.onoff_fact_day_reload(
        spark, base, day="20260315", target=target).collect())
    assert day == again and day
    kept = spark.read.schema(first.schema).parquet(target).filter(F.col("day_id") == "20260310")
    assert sorted(tuple(r) for r in kept.select(*first.columns).collect()) == other


def test_loads_refuse_overlapping_ranges(spark):
    tables = geo_tables()
    rows, ddl = tables["ip_ranges"]
    tables["ip_ranges"] = (rows + [(rows[0][0] + 10, rows[0][1] + 10, rows[0][2])], ddl)
    lines = [(1, RECEIVED, onoff_line("20240101080000", "A1"))]
    base = write_tables(spark, onoff_lines=(lines, LOG_SCHEMA), **tables)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(ValueError, match="overlapping"):
        traffic.onoff_traffic_load(spark, base, out=out)
