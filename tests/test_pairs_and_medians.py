"""Frequent pairs, exact grouped medians and range accuracy against plain Python."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest

from logweave.operators import pairs
from logweave.operators.metrics import grouped_median
from logweave.plans import numbers
from tests import plain_logs as P
from tests.tables import write_tables


def pairs_in(lists: list[str], least: int) -> dict:
    """Counted pairs of the tokens of comma-separated lists."""
    baskets = [sorted({t for t in line.split(",") if len(t) > 1}) for line in lists]
    single, both = Counter(t for b in baskets for t in b), Counter()
    for b in baskets:
        both.update(combinations([t for t in b if single[t] >= least], 2))
    return {(a, b): (n, n / (single[a] + single[b] - n))
            for (a, b), n in both.items() if n >= least}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_numbers_looked_up_together(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = numbers.numbers_looked_up_together(spark, base).collect()
    want = pairs_in(P.lines(base, "number_lists"), 3)
    assert {(r.number_a, r.number_b): (r.lists, r.similarity) for r in got} == want
    assert len(got) == len(want)


def test_pairs_of_a_list_longer_than_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK", 7)
    rng = random.Random(1)
    lists = [",".join(str(rng.randrange(10, 130)) for _ in range(n)) for n in (300, 200, 9, 8, 7, 1)]
    lists += [lists[3], "110,120,110", "110,119", "", ","]
    base = write_tables(spark, number_lists=(
        [(i, "20240101", line) for i, line in enumerate(lists)],
        "list_id bigint, day_id string, line string"))
    for least in (1, 2):
        got = numbers.numbers_looked_up_together(spark, base, min_lists=least).collect()
        assert {(r.number_a, r.number_b): (r.lists, r.similarity) for r in got} == pairs_in(
            lists, least)


def test_tasks_that_count_pairs_grow_with_the_pairs(spark, monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 2000, raising=False)
    key = "spark.sql.shuffle.partitions"
    before, context = spark.conf.get(key), spark.sparkContext
    rng = random.Random(3)
    lists = [",".join(str(rng.randrange(100, 400)) for _ in range(60)) for _ in range(40)]
    base = write_tables(spark, number_lists=(
        [(i, "20240101", line) for i, line in enumerate(lists)],
        "list_id bigint, day_id string, line string"))
    context.setJobGroup("pairs", "counts pairs")
    try:
        got = numbers.numbers_looked_up_together(spark, base).collect()
    finally:
        context._jsc.clearJobGroup()
    assert {(r.number_a, r.number_b): (r.lists, r.similarity) for r in got} == pairs_in(lists, 3)
    status = context.statusTracker()
    stages = [status.getStageInfo(stage) for job in status.getJobIdsForGroup("pairs")
              for stage in status.getJobInfo(job).stageIds]
    made = sum(math.comb(len(set(line.split(","))), 2) for line in lists)
    assert sum(stage.numTasks >= made / 2500 for stage in stages if stage) >= 2
    assert spark.conf.get(key) == before


def test_pairs_of_lists_without_text_and_with_one_id(spark):
    rows = [(1, "20240101", "110,120"), (1, "20240101", "110,119"), (2, "20240101", "110,120"),
            (3, "20240101", None), (4, None, "119,,120")]
    base = write_tables(spark, number_lists=(rows, "list_id bigint, day_id string, line string"))
    got = numbers.numbers_looked_up_together(spark, base, min_lists=1).collect()
    # Lists with the same id count as one list that holds the tokens of both.
    assert sorted((r.number_a, r.number_b, r.lists, r.similarity) for r in got) == [
        ("110", "110", 1, 0.2), ("110", "119", 2, 2 / 3), ("110", "120", 3, 1.0),
        ("119", "120", 2, 2 / 3)]


def test_grouped_median(spark):
    rng = random.Random(2)
    values = [(k, float(rng.randrange(40))) for k in (1, 1, 1, 1, 2, 3) for _ in range(150)]
    values += [(4, 1.5), (5, 2.0), (5, 3.0), (6, None)] + [(7, 9.0)] * 300 + [(7, 1.0)] * 299
    groups = defaultdict(list)
    for k, v in values:
        if v is not None:
            groups[k].append(v)
    df = spark.createDataFrame(values, "k int, v double")
    got = grouped_median(df, "k", "v", "m").collect()
    assert {r.k: (r.rows, r.m) for r in got} == {k: (len(v), median(v)) for k, v in groups.items()}
    assert len(got) == len(groups)


def plain_decimal(text: str, limit: int) -> float | None:
    digits = text.removeprefix("-").split(".")
    ok = len(digits) <= 2 and all(d.isascii() and d.isdigit() for d in digits)
    return float(text) if ok and abs(float(text)) <= limit else None


def kilometres(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Angle between two unit vectors, times the radius."""
    def unit(lon, lat):
        lon, lat = math.radians(lon), math.radians(lat)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    return 6371 * 2 * math.asin(min(1.0, math.dist(unit(*a), unit(*b)) / 2))
