"""Connected components and identity groups against union-find in plain Python."""

from __future__ import annotations

import random

from logweave.operators import components
from logweave.operators.components import connected_components, with_smallest
from logweave.plans.identities import identity_groups
from logweave.session import stored
from tests.tables import keyed_line, log_rows, write_tables


def smallest_of_group(nodes, links) -> dict:
    """Union-find: every node with the smallest node of its group."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_components_equal_union_find_on_random_graphs(spark):
    for seed in range(2):
        rng = random.Random(seed)
        links = [(rng.randrange(300), rng.randrange(300)) for _ in range(60 + 180 * seed)]
        links += [(900 + i, 901 + i) for i in range(40)]  # a long chain
        links += [(2000, 2001 + i) for i in range(100)]  # a hub
        links += links[:20]
        df = spark.createDataFrame(links + [(None, 5), (7, None)], "a long, b long")
        linked = [(a, b) for a, b in links if a != b]
        want = smallest_of_group({n for link in linked for n in link}, linked)
        got = connected_components(df).collect()
        assert len(got) == len(want)
        assert {r.node: r.component for r in got} == want


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_finished_groups_are_not_carried_through_later_rounds(spark, monkeypatch):
    sizes = []

    def counted(df, name):
        table = stored(df, name)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(components, "stored", counted)
    pairs = spark.range(5000).selectExpr("1000 + 2 * id a", "1001 + 2 * id b")
    chain = spark.range(60).selectExpr("id a", "id + 1 b")
    assert connected_components(pairs.union(chain)).count() == 10061
    # The links and the nodes set aside, once each, and what the chain needs.
    assert sum(sizes) < 2 * 5000 + 5000


def test_rows_of_a_hub_are_split_over_tasks(spark):
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
             "spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        hub = spark.range(60000, numPartitions=8).selectExpr("if(id % 3 = 0, id, -1) a", "id b")
        joined = with_smallest(hub)
        assert joined.filter("a = -1").agg({"m": "max"}).first()[0] == 1
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_identity_groups_equal_union_find_on_random_lines(spark):
    rng = random.Random(5)
    onoff, api, search, seen = [], [], [], []

    def some(letter: str, missing: float) -> str | None:
        """A value, an empty one now and then, or none."""
        if rng.random() < missing:
            return None
        return f"{letter}{rng.randrange(60)}" if rng.random() < 0.8 else ""

    for i in range(160):
        log = rng.choice([onoff, api, search])
        device, sim = some("d", 0.2), some("s", 0.3)
        phone = None if log is onoff else some("p", 0.4)
        fields = {"imei": device, "imsi": sim, "queryNum" if log is api else "mobileNO": phone}
        if log is api and device and i % 2:
            # The device of an API line may stand under another key.
            fields = {"imsi": sim, "ashwid": device, "queryNum": phone}
        log.append(keyed_line(**{k: v for k, v in fields.items() if v is not None}))
        seen.append([f"{kind}:{v}" for kind, v in
                     (("device", device), ("sim", sim), ("phone", phone)) if v])
    seen.append(["device:alone"])
    onoff += [keyed_line(imei="alone"), onoff[0]]
    base = write_tables(spark, onoff_lines=log_rows(onoff), api_lines=log_rows(api),
                        search_lines=log_rows(search))
    links = [(ids[0], other) for ids in seen for other in ids[1:]]
    want = smallest_of_group({i for ids in seen for i in ids}, links)
    got = identity_groups(spark, base).collect()
    assert len(got) == len(want)
    assert {f"{r.kind}:{r.value}": r.group_id for r in got} == want
