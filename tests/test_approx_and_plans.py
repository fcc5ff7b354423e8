"""Approximate jobs against exact counts, and plan properties of the main jobs."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.operators.parse import kept_device_events
from logweave.plans import devices, numbers, traffic
from logweave.plans.common import table


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_daily_uv(spark, base):
    exact = {r.day_id: (r.uv, r.pv) for r in traffic.onoff_events(spark, base).groupBy("day_id")
             .agg(F.count_distinct("imei").alias("uv"), F.count(F.lit(1)).alias("pv")).collect()}
    for r in traffic.approx_daily_uv(spark, base).collect():
        uv, pv = exact[r.day_id]
        assert r.pv == pv and abs(r.uv_estimate - uv) <= 0.05 * uv


def test_approx_province_uv(spark, base):
    exact = {r.region_code: (r.uv, r.pv) for r in traffic.onoff_events(spark, base)
             .groupBy("region_code").agg(F.count_distinct("imei").alias("uv"),
                                         F.count(F.lit(1)).alias("pv")).collect()}
    for r in traffic.approx_province_uv(spark, base).collect():
        uv, pv = exact[r.region_code]
        assert r.pv == pv and abs(r.uv_estimate - uv) <= 0.05 * uv


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_gap_quantiles(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    times = defaultdict(list)
    for r in kept_device_events(table(spark, base, "onoff_lines")).collect():
        times[r.imei].append(r.event_time)
    gaps = sorted((b - a).total_seconds() for own in map(sorted, times.values())
                  for a, b in zip(own, own[1:]))
    n = len(gaps)
    got = devices.approx_gap_quantiles(spark, base).first()
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        ranks = [i for i, g in enumerate(gaps, start=1) if g == value]
        assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_approx_top_numbers(spark, base):
    tokens = [t for r in table(spark, base, "number_lists").collect()
              for t in r.line.split(",") if len(t) >= 2]
    true, n = Counter(tokens), len(tokens)
    got = {r.tel_num: r.est_cnts for r in numbers.approx_top_numbers(spark, base).collect()}
    assert len(got) <= 30
    for tok, c in true.items():
        if c >= 0.02 * n:
            assert tok in got
    for tok, est in got.items():
        assert abs(est - true[tok]) <= 0.005 * n
        assert true[tok] >= 0.01 * n - 0.005 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_and_pushes(spark, base):
    df = devices.online_time(spark, base)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(line), StringContains(line,logid)" in text
    assert "ReadSchema: struct<line:string>" in text


def test_parse_stays_in_one_codegen_stage(spark, base):
    from logweave.operators.parse import onoff_fields

    key = "spark.sql.adaptive.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        plan = _plan(onoff_fields(table(spark, base, "onoff_lines")))
    finally:
        spark.conf.set(key, old)
    generate = [line for line in plan.split("\n") if "Generate inline" in line]
    assert generate and all("*(" in line for line in generate)
