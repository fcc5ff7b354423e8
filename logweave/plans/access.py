"""Web-server access logs of the short-link and portal sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.geo import locate_codes
from logweave.operators.metrics import count_by, global_rank, ranked_top
from logweave.operators.parse import (
    class0_redirects, dashed_ip, first_token, keep_lines, prefix_client, redirect_hits,
)
from logweave.plans.common import geo_dimension, table
from logweave.session import stored

# Month abbreviations of access-log dates, January to December.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# A GET of a path answered with status 302 (the status field after the request).
REDIRECT_REQUEST = r'"GET /([^ "]*) HTTP/1\.1" 302( |$)'
BRACKET_TIME = r"\[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):"
PREVIEW_ROWS = 20


def _access(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "access_lines")


def _month_number(name: Column) -> Column:
    pairs = []
    for i, m in enumerate(MONTHS, start=1):
        pairs += [F.lit(m), F.lit(f"{i:02d}")]
    return F.element_at(F.create_map(*pairs), name)


def local_day(line: Column) -> Column:
    """``yyyyMMdd`` of the bracketed local time, as written."""
    return F.concat(F.regexp_extract(line, BRACKET_TIME, 3),
                    _month_number(F.regexp_extract(line, BRACKET_TIME, 2)),
                    F.regexp_extract(line, BRACKET_TIME, 1))


def local_hour(line: Column) -> Column:
    """``yyyyMMddHH`` of the bracketed local time, as written."""
    return F.concat(local_day(line), F.regexp_extract(line, BRACKET_TIME, 4))


def redirect_counts(spark: SparkSession, base: str) -> DataFrame:
    """Short-link redirect hits per client address and requested path."""
    return count_by(redirect_hits(_access(spark, base)), ["ip", "types"], "count")


def short_link_hits(spark: SparkSession, base: str, code: str = "0Qk7Zx2",
                    preview: bool = True) -> DataFrame:
    """Redirect hits per client address for one 7-character short-link code."""
    counts = redirect_counts(spark, base)
    if preview:
        # The preview and the returned rows share the counts, so the log is parsed once.
        counts = stored(counts, "redirect-counts")
        counts.orderBy(F.desc("count"), "ip", "types").show(PREVIEW_ROWS, truncate=False)
    return counts.filter((F.length("types") == 7) & (F.col("types") == code))


def regional_link_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Hits, distinct clients and weight per province for class-0 short-link redirects."""
    hits = locate_codes(class0_redirects(_access(spark, base)), geo_dimension(spark, base), "ip",
                        guard="length", province_col="regioncode", city_col="latncode")
    return (hits.groupBy("regioncode").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("ips"),
        F.sum(F.lit(1)).cast("long").alias("weight")).orderBy("regioncode"))


def endpoint_top_clients(spark: SparkSession, base: str, endpoint: str = "account/code",
                         k: int = 100) -> DataFrame:
    """The ``k`` portal clients calling ``endpoint`` most often (ties by ascending client)."""
    portal = keep_lines(_access(spark, base).filter(F.col("site") == "portal"), [endpoint])
    counts = count_by(portal.select(first_token(F.col("line")).alias("client")), ["client"])
    return ranked_top(counts, [F.desc("cnts"), F.asc("client")], k).select("rank", "client",
                                                                           "cnts")


def site_pv_uv(spark: SparkSession, base: str) -> DataFrame:
    """Hits and distinct client addresses ('' included) over the whole short-link log."""
    short = _access(spark, base).filter(F.col("site") == "short")
    return short.select(dashed_ip(F.col("line")).alias("ip")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("ip").alias("uv"))


def site_ip_hits(spark: SparkSession, base: str) -> DataFrame:
    """Class-0 redirect hits per client address, every address ranked by hits then address."""
    counts = count_by(class0_redirects(_access(spark, base)), ["ip"])
    return global_rank(counts, [F.desc("cnts"), F.asc("ip")]).select("ip", "cnts", "rank")


def prefix_client_ips(spark: SparkSession, base: str) -> DataFrame:
    """Client of each short-link line by the prefix layout (text before '- -', stripped)."""
    short = _access(spark, base).filter(F.col("site") == "short")
    return short.select("line_id", prefix_client(F.col("line")).alias("client"))


def link_daily_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Redirects and distinct client addresses per local day and short-link code."""
    short = _access(spark, base).filter(F.col("site") == "short")
    line = F.col("line")
    hits = (short.filter(line.rlike(REDIRECT_REQUEST))
            .select(local_day(line).alias("day_id"),
                    F.substring_index(F.regexp_extract(line, REDIRECT_REQUEST, 1), "?", 1)
                    .alias("code"), dashed_ip(line).alias("ip")))
    return hits.groupBy("day_id", "code").agg(
        F.count(F.lit(1)).alias("redirects"),
        F.count_distinct(F.when(F.col("ip") != "", F.col("ip"))).alias("clients"))


def code_request_bursts(spark: SparkSession, base: str, limit: int = 20) -> DataFrame:
    """Portal clients requesting verification codes more than ``limit`` times in a local hour."""
    portal = keep_lines(_access(spark, base).filter(F.col("site") == "portal"), ["account/code"])
    line = F.col("line")
    counts = count_by(portal.select(first_token(line).alias("client"),
                                    local_hour(line).alias("hour_id")),
                      ["client", "hour_id"], "requests")
    return counts.filter(F.col("requests") > limit)
