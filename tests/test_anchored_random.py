"""Anchored sessions against a direct simulation on random events near midnight."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from logweave.operators.sessions import anchored_sessions

START = dt.datetime(2024, 1, 1, 23, 30, 0)


def simulate(times: list[int], gap: int = 900) -> tuple[int, int]:
    times = sorted(times)
    anchor, logins, total = times[0], 1, 1
    for t in times[1:]:
        d = t - anchor
        total += d
        if d >= gap:
            logins += 1
            anchor = t
    return logins, total


def test_random_devices_match_simulation(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for dev in range(60):
        n = rng.randint(1, 40)
        spread = rng.choice([600, 1800, 3 * 3600, 2 * 86400])
        offsets = [rng.randint(0, spread) for _ in range(n)]
        offsets += rng.sample(offsets, min(3, len(offsets)))  # repeated seconds
        times = [int((START + dt.timedelta(seconds=o)).replace(
            tzinfo=dt.timezone.utc).timestamp()) for o in offsets]
        expected[f"d{dev}"] = simulate(times)
        rows += [(f"d{dev}", t) for t in times]
    events = spark.createDataFrame(rows, "imei string, t long").select(
        "imei", F.timestamp_seconds("t").alias("event_time"))
    got = {r.imei: (r.logins, r.total_seconds) for r in anchored_sessions(events).collect()}
    assert got == expected


def test_groups_split_across_arrow_batches(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for dev in range(5):
        times = [int((START + dt.timedelta(seconds=rng.randint(0, 3 * 3600))).replace(
            tzinfo=dt.timezone.utc).timestamp()) for _ in range(60)]
        expected[f"d{dev}"] = simulate(times)
        rows += [(f"d{dev}", t) for t in times]
    events = spark.createDataFrame(rows, "imei string, t long").select(
        "imei", F.timestamp_seconds("t").alias("event_time"))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        got = {r.imei: (r.logins, r.total_seconds) for r in anchored_sessions(events).collect()}
    finally:
        spark.conf.set(key, old)
    assert got == expected
