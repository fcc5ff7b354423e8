"""Search API log: request extraction and demand per city and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.metrics import distinct_other_than
from logweave.operators.parse import search_fields
from logweave.plans.common import table


def search_request_extract(spark: SparkSession, base: str) -> DataFrame:
    """Every search line projected into its 15 request fields."""
    return search_fields(table(spark, base, "search_lines"))


def search_city_demand(spark: SparkSession, base: str) -> DataFrame:
    """Search requests and distinct devices per city code and search category."""
    return search_request_extract(spark, base).groupBy("ccode", "code").agg(
        F.count(F.lit(1)).alias("requests"),
        distinct_other_than("imei", "noimei", "").alias("devices"))


def search_zero_results(spark: SparkSession, base: str) -> DataFrame:
    """Searches per city code and category, and how many returned no results.

    ``zero_results`` counts lines whose ``resultCount`` is exactly '0';
    ``zero_share`` is their share of the group's searches.
    """
    rows = search_request_extract(spark, base).groupBy("ccode", "code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("resultcount") == "0").alias("zero_results"))
    return rows.withColumn("zero_share",
                           (F.col("zero_results") / F.col("requests")).cast("double"))
