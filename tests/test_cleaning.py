"""Phone-number rules, API field extraction, event times and geography guards."""

from __future__ import annotations

import pytest
from logweave.operators.geo import has_range_problems
from logweave.plans import  numbers
from tests.tables import LOG_SCHEMA, RECEIVED, geo_tables, onoff_line, write_tables

# Made-up phone numbers, one per validation rule.
PHONES = [
    ("110", "110"), ("911", None), ("1234", None), ("95000", "95000"), ("55000", None),
    ("55550000", None), ("400-100-0000", "4001000000"), ("8001000000", "8001000000"),
    ("4002000000", None), ("1390000000", None), ("021-55550000", "02155550000"),
    ("23900000000", None), ("+8613900000000", "13900000000"), ("008613900000000", "13900000000"),
    ("+8602155550000", None), ("+8695000", None), ("+8612", "12"), ("086", None),
    ("1390000000x", None),
]


def _api_line(extra: str = "", responsecode: str = '"0"') -> str:
    payload = ('{\\"ashwid\\":\\"W1\\",\\"channelno\\":\\"web\\",\\"id\\":\\"400-100-0000\\",'
               '\\"subjectNum\\":\\"110\\"}')
    return ('{' + extra + '"requesttime":"2024-01-01 10:20:30","requesttype":"64",'
            f'"requestip":"10.0.0.100","responsecode":{responsecode},"requestinfo":"{payload}"}}')


@pytest.fixture(scope="module")
def api_base(spark):
    lines = [
        (1, RECEIVED, _api_line()),
        (2, RECEIVED, _api_line(responsecode='"returned"')),
        (3, RECEIVED, _api_line(extra='"logid":"1",')),
        (4, RECEIVED, _api_line(responsecode="0")),
    ]
    return write_tables(spark, api_lines=(lines, LOG_SCHEMA), **geo_tables())


@pytest.fixture(scope="module")
def geo_base(spark):
    ips = ["10.0.0.200", "10.0.0.0", "10.0.0.201", "10.0.0.300", None, "10.0.7.100",
           "10.0.1.100", "10.0.2.100", "10.0.3.100", "10.0.4.100", "10.0.5.100", "10.0.6.100"]
    lines = [(i, RECEIVED, onoff_line("20240101080000", "A1", ip=ip) if ip else
              onoff_line("20240101080000", "A1").replace('"requestip":"10.0.0.100",', ""))
             for i, ip in enumerate(ips)]
    return write_tables(spark, onoff_lines=(lines, LOG_SCHEMA), **geo_tables())


@pytest.mark.parametrize("ranges, bad", [
    ([], False), ([(0, 10), (11, 70000), (70001, 300000), (300001, 300001)], False),
    ([(5, 4)], True), ([(0, 10), (10, 20)], True), ([(7, 7), (7, 7)], True),
    ([(0, 400000), (70000, 70001)], True), ([(0, 65536), (65536, 65540)], True),
    ([(0, 90), (10, 20), (30, 40)], True), ([(0, None), (None, 5), (3, 9)], False)])
def test_range_check_reads_each_range_once(spark, ranges, bad):
    seen = spark.sparkContext.accumulator(0)

    def noted(row):
        seen.add(1)
        return row

    rows = spark.sparkContext.parallelize(ranges, 2).map(noted)
    assert has_range_problems(spark.createDataFrame(rows, "start_ip long, end_ip long")) == bad
    assert seen.value == len(ranges)


def test_number_tokens(spark):
    base = write_tables(spark, number_lists=([(1, "20240101", "110,120,110,,7"),
                                              (2, "20240101", "120,110, 110,95000")],
                                             "list_id bigint, day_id string, line string"))
    counts = {r.tel_num: r.cnts for r in numbers.number_value_counts(spark, base).collect()}
    assert counts == {"110": 3, "120": 2, "95000": 1, " 110": 1}
    hist = {r.n: r.values for r in numbers.number_frequency_histogram(spark, base).collect()}
    assert hist == {1: 2, 2: 1, 3: 1}
    assert numbers.number_distinct_count(spark, base).first().distinct_values == 4
