"""Click, access-log and quality examples with hand-derived results."""

from __future__ import annotations

import pytest

from logweave.plans import access, clicks, quality
from tests.tables import ACCESS_SCHEMA, LOG_SCHEMA, RECEIVED, geo_tables, write_tables

# Made-up click and access log lines with documentation-style addresses.
CLICK = ('2024-01-01 09:00:00 {"areacode":"x","logid":"202401010900000000000002","requestinfo":'
         '"{\\"ID\\":\\"7\\",\\"NAME\\":\\"搜索\\",\\"NOTE\\":\\"首页\\",\\"channelno\\":\\"1001\\",'
         '\\"imei\\":\\"A1\\",\\"queryNum\\":\\"13900000000\\"}","requestip":"10.0.0.100",'
         '"responseinfo":"{\\"errorCode\\":\\"000000\\",\\"flag\\":true,\\"id\\":0}"}')

ACCESS = [
    "- 10.0.0.100 - - [01/Jan/2024:08:00:00 +0800] \"GET /0abc123 HTTP/1.1\" 302 0",
    "- 10.0.0.100 - - [01/Jan/2024:08:00:01 +0800] \"GET /2abc123 HTTP/1.1\" 302 0",
    "- 10.0.1.100 - - [01/Jan/2024:08:00:02 +0800] \"GET /0abc123 HTTP/1.1\" 200 302",
    "10.0.2.100 - - [01/Jan/2024:08:00:03 +0800] \"GET /account/code HTTP/1.1\" 200 5",
]


@pytest.fixture(scope="module")
def base(spark):
    clicks_rows = [(i, RECEIVED, CLICK) for i in range(3)]
    access_rows = [(i, RECEIVED, "portal" if line[0] != "-" else "short", line)
                   for i, line in enumerate(ACCESS)]
    access_rows.append(access_rows[0])  # a re-shipped copy of the same row
    return write_tables(spark, click_lines=(clicks_rows, LOG_SCHEMA),
                        access_lines=(access_rows, ACCESS_SCHEMA), **geo_tables())


def test_click_example(spark, base):
    events = clicks.click_events(spark, base).collect()
    e = events[0]
    assert (e.day_id, e.hour_id, e.id, e.name, e.note, e.channelno, e.imei, e.requestip,
            e.querynum) == ("20240101", "09", "7", "搜索", "首页", "1001", "A1", "10.0.0.100", "")
    fact = clicks.click_fact(spark, base).collect()
    assert len(fact) == 1 and fact[0].cnts == 3
    report = clicks.click_traffic_report(spark, base, preview=False).collect()
    assert [tuple(r) for r in report] == [(3, 1, "20240101")]


def test_redirects(spark, base):
    got = sorted(tuple(r) for r in access.redirect_counts(spark, base).collect())
    assert got == [("10.0.0.100", "0abc123", 2), ("10.0.0.100", "2abc123", 1),
                   ("10.0.1.100", "", 1)]
    hits = sorted(tuple(r) for r in access.regional_link_traffic(spark, base).collect())
    assert hits == [("330000", 2, 1, 2), ("460000", 1, 1, 1)]
    top = [tuple(r) for r in access.endpoint_top_clients(spark, base).collect()]
    assert top == [(1, "10.0.2.100", 1)]
    daily = sorted(tuple(r) for r in access.link_daily_clicks(spark, base).collect())
    assert daily == [("20240101", "0abc123", 2, 1), ("20240101", "2abc123", 1, 1)]


def test_duplicate_report(spark, base):
    got = {r.table_name: r for r in quality.repeated_lines_of(spark, base, "access_lines")}
    r = got["access_lines"]
    assert (r.lines, r.distinct_lines, r.repeated_lines, r.exact_copies) == (5, 4, 1, 1)
