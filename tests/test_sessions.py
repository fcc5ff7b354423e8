"""Logins, dwell and anchored sessions on hand-derived event offsets."""

from __future__ import annotations

import datetime as dt

import pytest

from logweave.plans import devices
from tests.tables import LOG_SCHEMA, RECEIVED, onoff_line, write_tables

START = dt.datetime(2024, 1, 1, 8, 0, 0)

# offsets (seconds after the first event) -> dwell per event, (logins, online), anchored (logins, total)
CASES = [
    ([0], [0], (1, 0), (1, 1)),
    ([0, 599], [599, 0], (1, 599), (1, 600)),
    ([0, 600], [0, 0], (2, 0), (1, 601)),
    ([0, 900], [0, 0], (2, 0), (2, 901)),
    ([0, 0, 10], [0, 10, 0], (1, 10), (1, 11)),
    ([0, 500, 1000, 1500], [500, 500, 500, 0], (1, 1500), (2, 2001)),
]


def _stamp(offset: int) -> str:
    return (START + dt.timedelta(seconds=offset)).strftime("%Y%m%d%H%M%S")


@pytest.fixture(scope="module")
def base(spark):
    rows, n = [], 0
    for case, (offsets, *_rest) in enumerate(CASES):
        for off in offsets:
            n += 1
            rows.append((n, RECEIVED, onoff_line(_stamp(off), f"D{case}")))
    # A device whose events cross midnight, in reverse arrival order.
    late = dt.datetime(2024, 1, 1, 23, 55, 0)
    for off in (400, 0):
        n += 1
        rows.append((n, RECEIVED, onoff_line((late + dt.timedelta(seconds=off)).strftime(
            "%Y%m%d%H%M%S"), "MIDNIGHT")))
    n += 1
    rows.append((n, RECEIVED, onoff_line(_stamp(5), "D0", kind="3")))  # exit event
    n += 1
    rows.append((n, RECEIVED, onoff_line(_stamp(7), None)))  # no imei key
    n += 1
    rows.append((n, RECEIVED, onoff_line(_stamp(8), "A-1")))  # hyphen: device ''
    n += 1
    rows.append((n, RECEIVED, onoff_line(_stamp(9), "D0", logid="2024")))  # short logid
    n += 1
    rows.append((n, RECEIVED, onoff_line(_stamp(9), "D0", logid="20240230080000" + "1")))
    return write_tables(spark, onoff_lines=(rows, LOG_SCHEMA))


def test_online_time(spark, base):
    got = {r.imei: (r.logins, r.online_seconds) for r in devices.online_time(spark, base).collect()}
    for case, (_, _, expected, _) in enumerate(CASES):
        assert got[f"D{case}"] == expected
    assert got["MIDNIGHT"] == (1, 400)
    assert got[""] == (1, 0)


def test_event_dwell(spark, base):
    rows = devices.event_dwell(spark, base).collect()
    for case, (_, dwell, _, _) in enumerate(CASES):
        assert sorted(r.dwell_seconds for r in rows if r.imei == f"D{case}") == sorted(dwell)
    for case, (_, _, (logins, online), _) in enumerate(CASES):
        assert sum(r.dwell_seconds for r in rows if r.imei == f"D{case}") == online


def test_anchored(spark, base):
    got = {r.imei: (r.logins, r.total_seconds)
           for r in devices.anchored_online_time(spark, base).collect()}
    for case, (_, _, _, expected) in enumerate(CASES[1:], start=1):
        assert got[f"D{case}"] == expected
    # The exit event of D0 counts here (no type filter): offsets 0 and 5.
    assert got["D0"] == (1, 6)


def test_sessions_agree_with_summary(spark, base):
    sessions = devices.device_sessions(spark, base).collect()
    summary = {r.imei: (r.logins, r.online_seconds)
               for r in devices.online_time(spark, base).collect()}
    for imei, (logins, online) in summary.items():
        mine = [s for s in sessions if s.imei == imei]
        assert len(mine) == logins
        assert sum(s.online_seconds for s in mine) == online


def test_daily_activity_splits_at_midnight(spark, base):
    got = {(r.imei, r.day_id): (r.events, r.logins, r.online_seconds)
           for r in devices.device_daily_activity(spark, base).collect()}
    assert got[("MIDNIGHT", "20240101")] == (1, 1, 0)
    assert got[("MIDNIGHT", "20240102")] == (1, 1, 0)


def test_timelines_sorted_with_duplicates(spark, base):
    got = {r.imei: r for r in devices.device_timelines(spark, base).collect()}
    d4 = got["D4"]
    assert d4.n_events == 3 and len(d4.event_times) == 3
    assert d4.event_times == sorted(d4.event_times)
    assert d4.event_times[0] == d4.event_times[1]
