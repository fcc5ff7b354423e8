"""Shared inputs of the jobs: stored log tables and the geography dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators.geo import range_geo_codes
from logweave.sources.files import load_table


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stored table."""
    return load_table(spark, base, name)


def geo_dimension(spark: SparkSession, base: str) -> DataFrame:
    """IP ranges with their province and city codes.

    The dimension is small (one row per range) and shared by most jobs, so it
    is cached: Spark's cache manager serves every later job whose plan builds
    the same dimension from the same files.
    """
    return range_geo_codes(table(spark, base, "ip_ranges"), table(spark, base, "province_codes"),
                           table(spark, base, "city_codes")).cache()
