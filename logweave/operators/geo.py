"""IPv4 geography: location texts to codes, and a range join from addresses to ranges.

A bare ``start_ip <= ip <= end_ip`` join plans as a nested loop. Instead the
range table is exploded over the 2^16-address blocks it covers and joined on
the block number, then checked with ``between``: an equi-join that Spark runs
as a hash join. Because ranges do not overlap, every block is covered by at
most (ranges starting in it + 1) ranges, so the exploded table is bounded by
65,536 plus the number of ranges, whatever the data volume. It is broadcast
only after its row count is checked against that bound; above it the join
falls back to a shuffle on the block number, where adaptive execution splits
hot blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.ip import DOTTED_QUAD, ip_to_long

BLOCK_BITS = 16
UNKNOWN_CODE = "000000"
# Rows of the exploded range table that may be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000

# Provinces whose city code is looked up under the province name itself.
CITY_IS_PROVINCE = ["澳门", "台湾", "香港", "海南", "天津", "北京", "重庆"]
# Counties that are looked up as cities in their own right.
CITY_IS_COUNTY = ["济源", "仙桃", "潜江", "天门", "神农架", "阿拉尔", "石河子"]


def latest_city_codes(city_codes: DataFrame) -> DataFrame:
    """One code per city name: the entry with the highest ``entry_no`` wins."""
    return (city_codes.groupBy("name")
            .agg(F.max_by("code", "entry_no").alias("code")))


def range_geo_codes(ranges: DataFrame, province_codes: DataFrame,
                    city_codes: DataFrame) -> DataFrame:
    """``(start_ip, end_ip, province_code, city_code)`` for every range.

    The location is trimmed of spaces and tabs, stripped of trailing ``|`` and
    split into fields; only 11-field locations are looked up. The city name is
    the province for a few municipalities and islands, a listed county when it
    is one, the full province name when the city is empty, else the city. The
    province is looked up by its first two characters; both lookups are exact
    and independent, and a miss gives ``000000``.
    """
    loc = F.regexp_replace(F.regexp_replace("location", r"^[ \t]+|[ \t]+$", ""), r"\|+$", "")
    parts = F.split(loc, r"\|", -1)
    province, city, county = F.get(parts, 2), F.get(parts, 3), F.get(parts, 4)
    city_name = (F.when(province.isin(*CITY_IS_PROVINCE), province)
                 .when(county.isin(*CITY_IS_COUNTY), county)
                 .when(city == "", province)
                 .otherwise(city))
    named = ranges.select(
        "start_ip", "end_ip", (F.size(parts) == 11).alias("_ok"),
        F.substring(province, 1, 2).alias("_pkey"), city_name.alias("_ckey"))
    prov = province_codes.select(F.col("name").alias("_pkey"), F.col("code").alias("_pcode"))
    city = latest_city_codes(city_codes).select(F.col("name").alias("_ckey"),
                                                F.col("code").alias("_ccode"))
    joined = named.join(prov, "_pkey", "left").join(city, "_ckey", "left")
    return joined.select(
        "start_ip", "end_ip",
        F.when(F.col("_ok"), F.coalesce("_pcode", F.lit(UNKNOWN_CODE)))
        .otherwise(F.lit(UNKNOWN_CODE)).alias("province_code"),
        F.when(F.col("_ok"), F.coalesce("_ccode", F.lit(UNKNOWN_CODE)))
        .otherwise(F.lit(UNKNOWN_CODE)).alias("city_code"))


def block_index(ranges: DataFrame) -> DataFrame:
    """Explode ranges over the 2^16-address blocks they cover (column ``_block``)."""
    return ranges.withColumn(
        "_block", F.explode(F.sequence(F.shiftright("start_ip", BLOCK_BITS),
                                       F.shiftright("end_ip", BLOCK_BITS))))


def _checked_broadcast(index: DataFrame, limit: int) -> DataFrame:
    """Broadcast ``index`` only when its counted size is within ``limit`` rows."""
    return F.broadcast(index) if index.count() <= limit else index


def locate(df: DataFrame, ranges: DataFrame, value_col: str,
           limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left range join: add the columns of the range that holds ``value_col``.

    ``ranges`` must have ``start_ip`` and ``end_ip`` (inclusive, non-overlapping);
    its other columns are carried over. Rows without a range get NULLs, and the
    row count of ``df`` is preserved.
    """
    extra = [c for c in ranges.columns]
    index = block_index(ranges).select("_block", *[F.col(c).alias("_r_" + c) for c in extra])
    index = _checked_broadcast(index, limit)
    probe = df.withColumn("_probe_block", F.shiftright(F.col(value_col), BLOCK_BITS))
    cond = ((probe["_probe_block"] == index["_block"])
            & F.col(value_col).between(index["_r_start_ip"], index["_r_end_ip"]))
    out = probe.join(index, cond, "left")
    return out.select(*df.columns, *[F.col("_r_" + c).alias(c) for c in extra])


def locate_codes(df: DataFrame, geo: DataFrame, ip_col: str, guard: str = "length",
                 province_col: str = "province_code", city_col: str = "city_code",
                 keep_match: bool = False) -> DataFrame:
    """Add province and city codes for the address text in ``ip_col``.

    ``geo`` is the output of :func:`range_geo_codes`. Guards:

    * ``length``: addresses under 9 characters, with an octet outside 0-255,
      or in no range get ``000000`` twice.
    * ``pattern``: text that is not four dotted digit groups gets
      ``noregionCode``/``nolatnCode``; otherwise as above without the length rule.
    """
    probe = df.withColumn("ip_value", ip_to_long(F.col(ip_col)))
    located = locate(probe, geo, "ip_value")
    found = F.col("start_ip").isNotNull() & F.col("ip_value").isNotNull()
    if guard == "length":
        ok = found & (F.length(ip_col) >= 9)
        prov = F.when(ok, F.col("province_code")).otherwise(F.lit(UNKNOWN_CODE))
        city = F.when(ok, F.col("city_code")).otherwise(F.lit(UNKNOWN_CODE))
    elif guard == "pattern":
        dotted = F.col(ip_col).rlike(DOTTED_QUAD)
        prov = (F.when(~dotted | F.col(ip_col).isNull(), F.lit("noregionCode"))
                .when(found, F.col("province_code")).otherwise(F.lit(UNKNOWN_CODE)))
        city = (F.when(~dotted | F.col(ip_col).isNull(), F.lit("nolatnCode"))
                .when(found, F.col("city_code")).otherwise(F.lit(UNKNOWN_CODE)))
    else:
        raise ValueError(f"unknown guard {guard!r}")
    keep = ["ip_value", "start_ip"] if keep_match else []
    return located.select(*df.columns, *keep, prov.alias(province_col), city.alias(city_col))


def _sweep(ranges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Inverted ranges, valid ranges with ids, and valid ranges that start inside an earlier one."""
    inverted = (ranges.filter(F.col("start_ip") > F.col("end_ip"))
                .select(F.col("start_ip").alias("start_ip_a"),
                        F.col("start_ip").alias("start_ip_b"), F.lit("inverted").alias("problem")))
    valid = (ranges.filter(F.col("start_ip") <= F.col("end_ip"))
             .select("start_ip", "end_ip")
             .withColumn("_rid", F.monotonically_increasing_id())
             .withColumn("_blk", F.shiftright("start_ip", BLOCK_BITS)))
    in_block = Window.partitionBy("_blk").orderBy("start_ip", "_rid").rowsBetween(
        Window.unboundedPreceding, -1)
    swept = valid.withColumn("_prev_end", F.max("end_ip").over(in_block))
    blocks = valid.groupBy("_blk").agg(F.max("end_ip").alias("_blk_end"))
    carried = blocks.withColumn(
        "_carry", F.max("_blk_end").over(Window.orderBy("_blk").rowsBetween(
            Window.unboundedPreceding, -1))).select("_blk", "_carry")
    flagged = (swept.join(carried, "_blk")
               .filter(F.greatest(F.coalesce("_prev_end", F.lit(-1)),
                                  F.coalesce("_carry", F.lit(-1))) >= F.col("start_ip"))
               .select(F.col("start_ip").alias("_b_start"), F.col("_rid").alias("_b_rid")))
    return inverted, valid, flagged


def has_range_problems(ranges: DataFrame) -> bool:
    """True when some range is inverted or overlaps another.

    If any ranges overlap, so do two that follow each other in the order of their starts.
    So each range is compared with the one before it in its 2^16-address block, and each
    block with the one before, in one pass over the table.
    """
    start, end = F.col("start_ip"), F.col("end_ip")
    before = F.lag("end_ip").over(Window.partitionBy("_blk").orderBy("start_ip"))
    blocks = (ranges.filter(start.isNotNull() & end.isNotNull())
              .select("start_ip", "end_ip", F.shiftright("start_ip", BLOCK_BITS).alias("_blk"))
              .withColumn("_bad", (start > end) | F.coalesce(before >= start, F.lit(False)))
              .groupBy("_blk").agg(F.max("_bad").alias("_bad"), F.min("start_ip").alias("_first"),
                                   F.max("end_ip").alias("_last")))
    earlier = F.lag("_last").over(Window.orderBy("_blk"))
    bad = blocks.select((F.col("_bad") | (earlier >= F.col("_first"))).alias("_bad"))
    return not bad.filter("_bad").isEmpty()


def range_problems(ranges: DataFrame) -> DataFrame:
    """Inverted ranges and every overlapping pair, as ``(start_ip_a, start_ip_b, problem)``.

    Pairs are found without comparing all ranges with each other. A sort-based
    sweep first flags each range that starts inside an earlier one: ranges are
    ordered within 2^16-address blocks and the largest end seen so far is
    carried across blocks through a per-block summary (at most 65,536 rows).
    Only flagged ranges are then probed, through the block-exploded range
    join, for the ranges that contain their start. A valid table flags nothing
    and probes nothing.
    """
    inverted, valid, flagged = _sweep(ranges)
    index = block_index(valid.select("start_ip", "end_ip", "_rid"))
    probe = flagged.withColumn("_probe_block", F.shiftright("_b_start", BLOCK_BITS))
    pairs = probe.join(
        index,
        (probe["_probe_block"] == index["_block"])
        & F.col("_b_start").between(index["start_ip"], index["end_ip"])
        & ((index["start_ip"] < F.col("_b_start"))
           | ((index["start_ip"] == F.col("_b_start")) & (index["_rid"] < F.col("_b_rid")))))
    overlaps = pairs.select(F.col("start_ip").alias("start_ip_a"),
                            F.col("_b_start").alias("start_ip_b"),
                            F.lit("overlap").alias("problem"))
    return inverted.unionByName(overlaps)
