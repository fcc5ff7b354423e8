"""Small stored tables written by tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

LOG_SCHEMA = "line_id bigint, received_at timestamp, line string"
ACCESS_SCHEMA = "line_id bigint, received_at timestamp, site string, line string"
RECEIVED = dt.datetime(2024, 1, 5, 0, 0, 0)

# Location fields: continent|country|province|city|county|carrier|area|country_en|cc|lon|lat
RANGE_ROWS = [
    ("浙江", "杭州", "", 0), ("海南", "三亚", "", 1), ("湖北", "", "仙桃", 2),
    ("内蒙古", "", "", 3), ("吉林", "吉林", "", 4), ("青海", "海南", "", 5), ("上海", "浦东", "", 6),
]
PROVINCES = [("浙江", "330000"), ("海南", "460000"), ("湖北", "420000"), ("内蒙", "150000"),
             ("吉林", "220000"), ("青海", "630000"), ("上海", "310000")]
CITIES = [(1, "杭州", "330100"), (2, "三亚", "460200"), (3, "海南", "460100"), (4, "仙桃", "429000"),
          (5, "内蒙古", "150100"), (6, "吉林", "220200"), (7, "吉林", "220100")]


def ip_value(a: int, b: int, c: int, d: int) -> int:
    return (a << 24) + (b << 16) + (c << 8) + d


def write_tables(spark: SparkSession, **tables) -> str:
    """Write ``name=(rows, ddl)`` pairs as ``<folder>/<name>.parquet``; returns the folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def geo_tables() -> dict:
    ranges = []
    for province, city, county, i in RANGE_ROWS:
        loc = f"亚洲|中国|{province}|{city}|{county}|isp|0|China|CN|1.0|2.0"
        ranges.append((ip_value(10, 0, i, 0), ip_value(10, 0, i, 200), loc))
    ranges.append((ip_value(10, 0, 7, 0), ip_value(10, 0, 7, 200),
                   "亚洲|中国|浙江|杭州||isp|0|China|CN|1.0|"))
    return {
        "ip_ranges": (ranges, "start_ip bigint, end_ip bigint, location string"),
        "province_codes": (PROVINCES, "name string, code string"),
        "city_codes": (CITIES, "entry_no bigint, name string, code string"),
    }


def onoff_line(time: str, imei: str | None, ip: str = "10.0.0.100", kind: str = "0",
               logid: str | None = None) -> str:
    """An app on/off log line; ``time`` is yyyyMMddHHmmss."""
    logid = logid if logid is not None else time + "0000000001"
    info = '{\\"imsi\\":\\"001\\",\\"type\\":\\"' + kind + '\\",\\"channelno\\":\\"1001\\"'
    if imei is not None:
        info += ',\\"imei\\":\\"' + imei + '\\"'
    info += "}"
    return (f'2024-01-01 08:00:00 {{"areacode":"x","datatime":"1","logid":"{logid}",'
            f'"requestinfo":"{info}","requestip":"{ip}",'
            '"responseinfo":"{\\"errorCode\\":\\"000000\\",\\"flag\\":true,\\"id\\":0}"}')


def keyed_line(**fields: str) -> str:
    """An API or search log line that holds ``fields`` in the outer JSON object."""
    return "{" + ",".join(f'"{k}":"{v}"' for k, v in fields.items()) + "}"


def log_rows(lines: list[str]) -> tuple[list[tuple], str]:
    """Rows and schema of a log table with these lines."""
    return [(i, RECEIVED, line) for i, line in enumerate(lines)], LOG_SCHEMA
