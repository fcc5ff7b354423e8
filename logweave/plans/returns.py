"""How likely each app device is to come back, learned from its past weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.times import utc_date
from logweave.operators.parse import device_events
from logweave.plans.common import table
from logweave.session import stored, temporary_tables

WEEK = 7
# Past weeks that are learned from, at most.
LEARNED_WEEKS = 8
FEATURES = ["active_share", "week_share", "recency"]


def activity_before(days: DataFrame, first_day: dt.date, dates: list[dt.date]) -> DataFrame:
    """What was known of each device at the end of each date, and whether it came back.

    ``days`` has the distinct days of each device. All features are shares or lie
    between 0 and 1, so dates with a longer history behind them can be compared with
    earlier ones. Devices without an event up to a date have no row for it.
    """
    until = F.col("as_of")
    seen = days.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in dates])))
    past = F.when(F.col("day") <= until, F.col("day"))
    week_before = F.col("day").between(F.date_sub(until, WEEK - 1), until)
    week_after = F.col("day").between(F.date_add(until, 1), F.date_add(until, WEEK))
    return seen.groupBy("imei", "as_of").agg(
        (F.count(past) / (F.datediff(until, F.lit(first_day)) + 1)).alias("active_share"),
        (F.count_if(week_before) / WEEK).alias("week_share"),
        (1 / (1 + F.datediff(until, F.max(past)))).alias("recency"),
        F.max(week_after).cast("int").alias("returned"),
    ).filter(F.col("recency").isNotNull())


def chance_in_order(scored: DataFrame, score: str) -> float | None:
    """The chance that a device that returned scores above one that didn't, ties counting half.

    Devices are first counted by score. None if all returned or none did.
    """
    by_score = scored.groupBy(F.col(score).alias("score")).agg(
        F.sum("returned").alias("came"), F.count_if(F.col("returned") == 0).alias("stayed"))
    rows = sorted(by_score.collect())
    won = below = 0
    for _, came, stayed in rows:
        won += came * (below + stayed / 2)
        below += stayed
    pairs = sum(came for _, came, _ in rows) * below
    return won / pairs if pairs else None


def learn_weights(known: DataFrame) -> tuple[list[float], float] | None:
    """Weights of the features and the intercept; None without both outcomes.

    Equal devices are one weighted row, so what is learned from stays small. More activity
    never lowers a score, which keeps chance patterns of short histories out.
    """
    rows = known.groupBy(*FEATURES, "returned").agg(F.count("*").cast("double").alias("devices"))
    if rows.select("returned").distinct().count() < 2:
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    no_less = DenseMatrix(1, len(FEATURES), [0.0] * len(FEATURES))
    model = LogisticRegression(labelCol="returned", weightCol="devices", regParam=0.01,
                               lowerBoundsOnCoefficients=no_less).fit(rows)
    return [float(w) for w in model.coefficients], model.intercept


def return_chance(weights: tuple[list[float], float] | None) -> Column:
    """The score of a device: the model's chance, or the share of active days without a model."""
    if weights is None:
        return F.col("active_share")
    total = sum((F.col(f) * w for f, w in zip(FEATURES, weights[0])), F.lit(weights[1]))
    return 1 / (1 + F.exp(-total))


def device_return_scores(spark: SparkSession, base: str, cutoff: str | int = "20260321",
                         report: bool = True) -> DataFrame:
    """Chance that each device seen up to ``cutoff`` (yyyyMMdd) has an event in the week after it.

    The model learns from earlier weeks whose outcome was known by then; later events are
    never read. The last such week is first kept apart, to report how well a model of the
    weeks before it puts returning devices above others, beside the plain order by active
    days. Without an earlier week, or if all devices did the same, the share of active days
    is the score.
    """
    last = dt.datetime.strptime(str(cutoff), "%Y%m%d").date()
    with temporary_tables(spark) as keep:
        events = device_events(table(spark, base, "onoff_lines"), keep=())
        days = stored(events.select("imei", utc_date(F.col("event_time")).alias("day"))
                      .filter((F.col("imei") != "") & (F.col("day") <= F.lit(last))).distinct(),
                      "device-days")
        first = days.agg(F.min("day")).first()[0] or last
        weeks = [last - dt.timedelta(WEEK * n) for n in range(1, LEARNED_WEEKS + 1)]
        weeks = [day for day in weeks if day >= first]
        known = stored(activity_before(days, first, weeks), "past-weeks") if weeks else None
        if report and len(weeks) > 1:
            held_out = known.filter(F.col("as_of") == weeks[0]).withColumn(
                "score", return_chance(learn_weights(known.filter(F.col("as_of") < weeks[0]))))
            print(f"week after {weeks[0]}, not learned from: returning devices first with chance",
                  chance_in_order(held_out, "score"), "- by active days:",
                  chance_in_order(held_out, "active_share"))
        weights = learn_weights(known) if weeks else None
        return keep(activity_before(days, first, [last]).select(
            "imei", return_chance(weights).cast("double").alias("score")), "return-scores")
