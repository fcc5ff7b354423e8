"""Click paths, session journeys, province stays and the daily report against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from logweave.operators.sessions import actions_in_sessions, sessions, stays
from logweave.plans import devices, journeys, service
from tests import plain_logs as P

FOLDERS = ["sf0.001", "odd"]


def seconds(time: dt.datetime | None) -> int | None:
    """Epoch seconds of a collected timestamp."""
    return None if time is None else int(time.timestamp())


@pytest.mark.parametrize("folder", FOLDERS)
def test_click_paths(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    clicks = defaultdict(list)
    for line in set(P.lines(base, "click_lines")):
        c = P.click(line)
        if c["kept"] and c["imei"] and c["time"] is not None:
            clicks[c["imei"]].append((c["time"], line.encode(), c["name"]))
    steps, users = Counter(), defaultdict(set)
    for imei, path in clicks.items():
        path.sort()
        for (t, _, name), (after, _, following) in zip(path, path[1:] + [(1 << 60, b"", "")]):
            step = name, following if after - t < 600 else None
            steps[step] += 1
            users[step].add(imei)
    got = journeys.click_paths(spark, base).collect()
    assert {(r.from_item, r.to_item): (r.steps, r.devices) for r in got} == {
        step: (n, len(users[step])) for step, n in steps.items()}


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_actions_at_the_edges_of_a_session_over_midnight(spark):
    events = spark.createDataFrame(
        [("a", at("2024-01-01 23:50:00")), ("a", at("2024-01-01 23:59:30")),
         ("a", at("2024-01-02 00:05:00")), ("a", at("2024-01-02 00:15:00"))],
        "imei string, event_time timestamp")
    actions = spark.createDataFrame(
        [("a", at("2024-01-01 23:49:59"), "x"), ("a", at("2024-01-01 23:50:00"), "x"),
         ("a", at("2024-01-02 00:14:59"), "x"), ("a", at("2024-01-02 00:15:00"), "y"),
         ("a", at("2024-01-02 00:24:59"), "y"), ("a", at("2024-01-02 00:25:00"), "y"),
         ("b", at("2024-01-02 00:00:00"), "x")], "imei string, event_time timestamp, kind string")
    rows = actions_in_sessions(sessions(events), actions, ["x", "y"]).orderBy("session_start")
    assert [(r.x, r.y) for r in rows.collect()] == [(2, 0), (0, 2)]


def test_stays_over_days_and_within_one_second(spark):
    seen = [("a", at("2024-01-01 10:00:00"), "p"), ("a", at("2024-01-01 23:59:59"), "q"),
            ("a", at("2024-01-02 00:00:00"), "q"), ("a", at("2024-01-04 12:00:00"), "q"),
            ("a", at("2024-01-05 08:00:00"), "r"), ("a", at("2024-01-05 08:00:00"), "q"),
            ("a", at("2024-01-05 08:00:00"), "s"), ("a", at("2024-01-05 08:00:00"), "s")]
    got = stays(spark.createDataFrame(seen, "imei string, event_time timestamp, place string"),
                "place").orderBy("valid_from", "place").collect()
    last = seconds(at("2024-01-05 08:00:00"))
    assert [(r.place, seconds(r.valid_from), seconds(r.valid_to)) for r in got] == [
        ("p", seconds(seen[0][1]), seconds(seen[1][1])), ("q", seconds(seen[1][1]), last),
        ("r", last, last), ("s", last, None)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_service_report(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    seen = [("app_events", time, imei) for imei, time in
            map(P.device_event, P.lines(base, "onoff_lines"))]
    seen += [("clicks", c["time"], c["imei"]) for c in map(P.click, P.lines(base, "click_lines"))]
    seen += [("api_requests", P.api_time(x), P.api_device(x)) for x in P.lines(base, "api_lines")]
    seen += [("searches", P.written_time(P.field(x, "requesttime")), P.field(x, "imei"))
             for x in P.lines(base, "search_lines")]
    for r in P.rows(base, "access_lines"):
        text = P.group(r"\[(\d\d/\w{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\]", r["line"])
        try:
            time = int(dt.datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z").timestamp())
        except ValueError:
            time = None
        seen.append((r["site"] + "_hits", time, ""))
    counts, users = defaultdict(Counter), defaultdict(set)
    for kind, time, device in seen:
        counts[P.day(time)][kind] += 1
        users[P.day(time)] |= {device} - {"", "noimei"}
    got = service.daily_service_report(spark, base).collect()
    assert {r.day_id: [r[k] for k in service.KINDS] + [r.active_devices] for r in got} == {
        day: [n[k] for k in service.KINDS] + [len(users[day])] for day, n in counts.items()}
    assert len(got) == len(counts)
