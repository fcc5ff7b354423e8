"""Return scores: quality on the coming week, no look ahead, and what happens without a past."""

from __future__ import annotations

import os

import pytest

from logweave.plans import returns
from tests import plain_logs as P
from tests.tables import log_rows, onoff_line, write_tables

CUTOFF = "20260321"


def chance(scored: list[tuple[float, bool]]) -> float:
    """Share of (returned, not returned) pairs in the right order, ties half."""
    came, stayed = [[s for s, r in scored if r == side] for side in (True, False)]
    return sum((a > b) + (a == b) / 2 for a in came for b in stayed) / (len(came) * len(stayed))


def test_quality_and_no_look_ahead(spark, data_root, capsys):
    base = os.path.join(data_root, "sf0.01")
    days: dict[str, set[str]] = {}
    for imei, time in map(P.device_event, P.lines(base, "onoff_lines")):
        if imei and time is not None:
            days.setdefault(imei, set()).add(P.day(time))
    got = {r.imei: r.score for r in returns.device_return_scores(spark, base, CUTOFF).collect()}
    assert "not learned from" in capsys.readouterr().out
    active = {imei: sum(d <= CUTOFF for d in seen) for imei, seen in days.items()}
    assert set(got) == {imei for imei, n in active.items() if n}
    assert all(0 <= s <= 1 for s in got.values())
    back = {imei: any(CUTOFF < d <= "20260328" for d in days[imei]) for imei in got}
    plain = chance([(active[imei], back[imei]) for imei in got])
    assert chance([(got[imei], back[imei]) for imei in got]) >= plain - 0.03

    kept = [x for x in P.lines(base, "onoff_lines") if P.day(P.device_event(x)[1]) <= CUTOFF]
    shorter = write_tables(spark, onoff_lines=log_rows(kept))
    again = {r.imei: r.score for r in returns.device_return_scores(
        spark, shorter, CUTOFF, report=False).collect()}
    assert again == pytest.approx(got, abs=1e-12)


def test_without_an_earlier_week_active_days_are_the_score(spark):
    lines = [onoff_line(f"2024010{d}120000", imei) for imei, d in
             (("a", 1), ("a", 2), ("a", 2), ("b", 2), ("", 1), ("c", 5))]
    base = write_tables(spark, onoff_lines=log_rows(lines))
    got = {r.imei: r.score for r in returns.device_return_scores(spark, base, "20240104").collect()}
    assert got == {"a": 0.5, "b": 0.25}
    assert returns.device_return_scores(spark, base, "20231231").count() == 0


def test_chance_in_order(spark):
    rows = [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (0.7, 0)]
    df = spark.createDataFrame(rows, "score double, returned int")
    assert returns.chance_in_order(df, "score") == pytest.approx(chance(rows))
    assert returns.chance_in_order(df.filter("returned = 1"), "score") is None
