"""People behind identifiers: devices, SIM cards and phone numbers seen together in the logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.fields import keyed_field
from logweave.operators.api import DEVICE_KEYS, device_id
from logweave.operators.components import connected_components
from logweave.operators.parse import api_fields
from logweave.plans.common import table
from logweave.session import stored


def _identifier(kind: str, value: Column, missing: str) -> Column:
    """``kind:value``, or NULL where the line has no such value."""
    return F.when(~value.isin("", missing), F.concat(F.lit(f"{kind}:"), value))


def _identifiers(spark: SparkSession, base: str) -> DataFrame:
    """The first identifier of a line, a, with each other one, b, over three logs.

    b is NULL where a line has only one. Equal pairs are one.
    """
    line = F.col("line")

    def field(kind: str, key: str) -> Column:
        return _identifier(kind, keyed_field(line, key), "no" + key)

    onoff = table(spark, base, "onoff_lines").select(
        field("device", "imei"), field("sim", "imsi"), F.lit(None).cast("string"))
    api = api_fields(table(spark, base, "api_lines"), keys=[*DEVICE_KEYS, "imsi", "queryNum"]).select(
        _identifier("device", device_id(), "noimei"), _identifier("sim", F.col("imsi"), "noimsi"),
        _identifier("phone", F.col("querynum"), "noqueryNum"))
    search = table(spark, base, "search_lines").select(
        field("device", "imei"), field("sim", "imsi"), field("phone", "mobileNO"))
    ids = onoff.union(api).union(search).toDF("device", "sim", "phone").select(
        F.array_compact(F.array("device", "sim", "phone")).alias("ids"))
    return ids.select(F.get("ids", F.lit(0)).alias("a"),
                      F.explode_outer(F.slice("ids", 2, 2)).alias("b")).filter("a IS NOT NULL").distinct()


def identity_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every device, SIM and phone identifier with the group it belongs to.

    Identifiers on one line belong together, and so does everything that chains of
    lines connect, across the on/off, API and search logs. A group is named by its
    smallest ``kind:value``. A line adds two links at most, from its first identifier
    to the others, and equal links are one, so a number that millions of lines carry
    costs one link for each partner.
    """
    found = stored(_identifiers(spark, base), "identifiers")
    linked = connected_components(found)
    alone = found.filter("b IS NULL").select(F.col("a").alias("node")).join(linked, "node", "left_anti")
    return linked.union(alone.select("node", "node")).select(
        F.substring_index("node", ":", 1).alias("kind"),
        F.expr("substring(node, locate(':', node) + 1)").alias("value"),
        F.col("component").alias("group_id"))
