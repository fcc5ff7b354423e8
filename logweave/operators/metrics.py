"""Counts, page views, unique visitors, frequencies and top-k reports.

Counts and sums run as partial plus final aggregation (map-side combine), so
a hot key is reduced inside each task before anything is shuffled. Distinct
counts are exact unless the function name says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import shared_dir, stored, temporary_tables

ONOFF_FACT_KEYS = ["imei", "day_id", "hour", "ip", "region_code", "latn_code"]
CLICK_FACT_KEYS = ["day_id", "hour_id", "id", "name", "note", "channelno", "imei", "requestip",
                   "region_code", "latn_code", "querynum"]
API_FACT_KEYS = ["day_id", "hour_id", "requestip", "channelno", "imei", "imsi", "latn_code",
                 "region_code", "querynum", "subjectnum", "requesttype", "responsecode"]


def count_by(df: DataFrame, keys: list[str], name: str = "cnts") -> DataFrame:
    """One row per key combination with the number of rows as ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def traffic_summary(fact: DataFrame, device: str = "imei", hour: str = "hour") -> DataFrame:
    """One row: fact rows, summed counts, distinct devices and distinct hours of day."""
    return fact.agg(F.count(F.lit(1)).alias("cnts"), F.sum("cnts").alias("pv"),
                    F.count_distinct(device).alias("uv"), F.count_distinct(hour).alias("hr"))


def pv_uv(df: DataFrame, keys: list[str], device: str = "imei", weight: str | None = None,
          pv: str = "pv", uv: str = "uv") -> DataFrame:
    """Page views (rows, or summed ``weight``) and distinct devices per key."""
    views = F.sum(weight) if weight else F.count(F.lit(1))
    return df.groupBy(*keys).agg(views.cast("long").alias(pv),
                                 F.count_distinct(device).alias(uv))


def distinct_other_than(c: str, *sentinels: str) -> Column:
    """Exact distinct count of ``c`` ignoring the given sentinel values."""
    return F.count_distinct(F.when(~F.col(c).isin(*sentinels), F.col(c)))


def ranked_top(counts: DataFrame, order: list[Column], k: int | None,
               rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows when ``k`` is None) with a 1-based rank.

    With ``k`` set, Spark plans ``orderBy().limit()`` as a distributed top-k
    (each task keeps its best ``k``), so the final ranking sees at most ``k``
    rows. Without ``k`` every row is ranked by :func:`global_rank`.
    """
    if k is None:
        return global_rank(counts, order, rank)
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def split_tokens(lines: DataFrame, col: str = "line", min_length: int = 2) -> DataFrame:
    """One row per comma-separated token of at least ``min_length`` characters, untrimmed."""
    return (lines.select(F.explode(F.split(F.col(col), ",", -1)).alias("tel_num"))
            .filter(F.length("tel_num") >= min_length))


def value_counts(tokens: DataFrame, col: str = "tel_num") -> DataFrame:
    return count_by(tokens, [col])


def frequency_histogram(counts: DataFrame, col: str = "cnts") -> DataFrame:
    """For each count n, how many values occur exactly n times."""
    return counts.groupBy(F.col(col).alias("n")).agg(F.count(F.lit(1)).alias("values"))


def sum_or_null(c: str, name: str) -> Column:
    """Sum ignoring NULLs, NULL when there is no value (SQL ``sum``)."""
    return F.sum(c).cast("long").alias(name)


def grouped_median(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``(key, rows, name)``: exact median of ``value`` for each key, NULLs left out.

    For an even number of rows it is the mean of the two middle ones. Equal values are
    counted, then put in order over range partitions, so the values of one key may lie in
    many tasks. What goes before a partition comes from one row for each key and partition.
    """
    with temporary_tables(df.sparkSession) as keep:
        counts = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(
            F.count("*").alias("_n"))
        # The stored partition number fixes the order for both uses below.
        dealt = stored(counts.repartitionByRange(key, value)
                       .withColumn("_part", F.spark_partition_id()), "ordered-values")
        parts = dealt.groupBy(key, "_part").agg(F.sum("_n").alias("_size"))
        of_key = Window.partitionBy(key)
        before = F.sum("_size").over(of_key.orderBy("_part")) - F.col("_size")
        parts = parts.select(key, "_part", before.alias("_before"),
                             F.sum("_size").over(of_key).alias("rows"))
        up_to = F.sum("_n").over(Window.partitionBy(key, "_part").orderBy(value))
        placed = dealt.withColumn("_up_to", up_to).join(parts, [key, "_part"]).withColumn(
            "_up_to", F.col("_up_to") + F.col("_before"))

        def holds(position: Column) -> Column:
            last = F.col("_up_to")
            return ((position > last - F.col("_n")) & (position <= last)).cast("int")

        middle = holds(F.floor((F.col("rows") + 1) / 2)) + holds(F.floor(F.col("rows") / 2) + 1)
        return keep(placed.withColumn("_middle", middle).filter("_middle > 0").groupBy(key, "rows")
                    .agg((F.sum(F.col(value) * F.col("_middle")) / 2).alias(name)), "medians")


def global_rank(df: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """Rank every row by ``order`` (1-based) without moving all rows into one partition.

    The rows are range-partitioned and sorted by ``order``; each row's rank is
    its position inside its partition plus the sizes of all earlier
    partitions. Only the per-partition sizes (one row per partition) are
    combined in a single task. ``order`` must be a total order. The sorted
    rows are checkpointed to the shared checkpoint folder so that partition
    sizes and positions come from one and the same materialisation.
    """
    shared_dir(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"),
                                                                      33)).checkpoint()
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(rank, (F.col("_offset") + F.col("_pos") + 1).cast("int"))
            .drop("_pid", "_pos", "_offset"))
