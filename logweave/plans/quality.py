"""Data-quality reports over the stored log tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.plans.common import table

LOG_TABLES = ["onoff_lines", "click_lines", "api_lines", "search_lines", "access_lines"]


def repeated_lines(df: DataFrame, name: str) -> DataFrame:
    """Stored rows, distinct line texts, repeated lines and exact whole-row copies of one table.

    One chain of aggregations: distinct whole rows with their counts (copies
    merge map-side), then those rows per line text, then one small total. This
    shuffles each row once, instead of expanding every row for two separate
    distinct counts. Lines are compared by their SHA-256 digest, so their texts
    are never shuffled.
    """
    df = df.withColumn("line", F.sha2("line", 256))
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    texts = rows.groupBy("line").agg(F.sum("_copies").alias("_lines"),
                                     F.count(F.lit(1)).alias("_rows"))
    stats = texts.agg(F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"),
                      F.sum("_rows").alias("_rows"))
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    return stats.select(F.lit(name).alias("table_name"), lines.alias("lines"),
                        F.col("distinct_lines").cast("long"),
                        (lines - F.col("distinct_lines")).cast("long").alias("repeated_lines"),
                        (lines - F.coalesce(F.col("_rows"), F.lit(0))).cast("long")
                        .alias("exact_copies"))


def duplicate_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Repeated log lines per log table."""
    parts = [repeated_lines(table(spark, base, t), t) for t in LOG_TABLES]
    return reduce(DataFrame.unionByName, parts)


def repeated_lines_of(spark: SparkSession, base: str, name: str) -> list:
    """The repeated-line figures of one log table, as rows."""
    return repeated_lines(table(spark, base, name), name).collect()
