"""What people do in the app: paths through its menu, and the actions of each session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.phone import accepted_number
from logweave.functions.times import parse_compact_time, parse_time_text
from logweave.operators import api as A
from logweave.operators import sessions as S
from logweave.operators.parse import api_fields, click_fields, kept_device_events, search_fields
from logweave.plans.common import table

# Clicks are put in order by device and hour.
SLOT_SECONDS = 3600


def click_paths(spark: SparkSession, base: str, gap: int = S.LOGIN_GAP) -> DataFrame:
    """How often each menu item is opened right after each other one, and where paths end.

    A click leads to the same device's next click if that follows within ``gap`` seconds,
    else ``to_item`` is NULL. Lines with the same text are one click.
    """
    clicks = (click_fields(table(spark, base, "click_lines"), keep=("line",))
              .select("imei", "name", "line",
                      F.unix_seconds(parse_compact_time(F.col("logid"))).alias("t"))
              .filter((F.col("imei") != "") & F.col("t").isNotNull()).distinct())

    # A click also joins the hour before it if a click of that hour may lead to it, so
    # that a busy device is split by hour and no step over the hour is lost.
    def slot(seconds):
        return F.floor(seconds / SLOT_SECONDS)

    dealt = clicks.withColumn("slot", F.explode(F.array_distinct(F.array(
        slot(F.col("t")), slot(F.col("t") - gap + 1)))))
    following = F.lead(F.struct("t", "name")).over(
        Window.partitionBy("imei", "slot").orderBy("t", "line"))
    steps = (dealt.withColumn("next", following).filter(F.col("slot") == slot(F.col("t")))
             .select("imei", F.col("name").alias("from_item"),
                     F.when(F.col("next.t") - F.col("t") < gap, F.col("next.name"))
                     .alias("to_item")))
    return steps.groupBy("from_item", "to_item").agg(
        F.count("*").alias("steps"), F.count_distinct("imei").alias("devices"))


def _actions(spark: SparkSession, base: str) -> DataFrame:
    """Device, time and kind of every click, search and number lookup that has both."""
    clicks = click_fields(table(spark, base, "click_lines"), keep=()).select(
        "imei", parse_compact_time(F.col("logid")).alias("event_time"),
        F.lit("clicks").alias("kind"))
    searches = search_fields(table(spark, base, "search_lines")).select(
        "imei", parse_time_text(F.col("reqtime")), F.lit("searches"))
    api = api_fields(table(spark, base, "api_lines"), keep=["line"],
                     keys=[*A.DEVICE_KEYS, "logid", "requesttime", "requesttype", "id", "subjectNum"])
    number = accepted_number(A.phone_raw(A.request_type(F.col("requesttype")), F.col("id"),
                                         F.col("subjectnum")))
    lookups = api.filter(number.isNotNull()).select(
        A.device_id(), parse_compact_time(A.event_text(F.col("logid"), F.col("requesttime"),
                                                       F.col("line"))), F.lit("lookups"))
    return clicks.union(searches).union(lookups).filter(
        ~F.col("imei").isin("", "noimei") & F.col("event_time").isNotNull())


def session_journeys(spark: SparkSession, base: str) -> DataFrame:
    """Menu clicks, searches and number lookups in each login session of each device."""
    events = kept_device_events(table(spark, base, "onoff_lines")).filter(F.col("imei") != "")
    return S.actions_in_sessions(S.sessions(events), _actions(spark, base),
                                 ["clicks", "searches", "lookups"])
