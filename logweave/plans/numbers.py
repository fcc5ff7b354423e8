"""Looked-up number lists: token counts, distinct values, frequency histogram, top values."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.metrics import frequency_histogram, ranked_top, split_tokens, value_counts
from logweave.operators.pairs import frequent_pairs
from logweave.plans.common import table
from logweave.session import stored, stored_folder
from logweave.sources.files import read_parquet

# Counters kept per partition by the heavy-hitter summary.
SUMMARY_COUNTERS = 1000
PREVIEW_ROWS = 20


def _tokens(spark: SparkSession, base: str) -> DataFrame:
    return split_tokens(table(spark, base, "number_lists"))


def number_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each looked-up number token (tokens of two or more characters, untrimmed)."""
    return value_counts(_tokens(spark, base))


def number_distinct_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct looked-up number tokens."""
    return number_value_counts(spark, base).agg(F.count(F.lit(1)).alias("distinct_values"))


def number_frequency_histogram(spark: SparkSession, base: str) -> DataFrame:
    """How many distinct tokens occur exactly n times."""
    return frequency_histogram(number_value_counts(spark, base))


def number_frequency_report(spark: SparkSession, base: str, k: int = 30, report: bool = True,
                            out: str | None = None) -> DataFrame:
    """The ``k`` most frequent tokens (ties by ascending token).

    With ``report``, the whole frequency histogram is written as Parquet to ``out`` (a fresh
    shared folder by default), and the distinct count and the histogram's first rows are printed.
    """
    counts = number_value_counts(spark, base)
    if report:
        # The report and the returned rows share the counts, which are far fewer than the tokens.
        counts = stored(counts, "number-counts")
        out = out or stored_folder(spark, "number-histogram")
        frequency_histogram(counts).write.mode("errorifexists").parquet(out)
        histogram = read_parquet(spark, out)
        print("distinct numbers:", histogram.agg(F.sum("values")).first()[0] or 0)
        histogram.orderBy("n").show(PREVIEW_ROWS, truncate=False)
    return ranked_top(counts, [F.desc("cnts"), F.asc("tel_num")], k).select(
        "rank", "tel_num", "cnts")


def numbers_looked_up_together(spark: SparkSession, base: str, min_lists: int = 3) -> DataFrame:
    """Pairs of numbers that ``min_lists`` or more lists contain together.

    ``similarity`` is the share of such lists among those with at least one of the two.
    """
    lists = table(spark, base, "number_lists").select(
        F.col("list_id").alias("basket"), F.array_distinct(F.filter(
            F.split("line", ",", -1), lambda t: F.length(t) > 1)).alias("items"))
    return frequent_pairs(lists, min_lists).select(
        F.col("item_a").alias("number_a"), F.col("item_b").alias("number_b"),
        F.col("baskets").alias("lists"), "similarity")


def _partition_summary(counters: int):
    """Per-partition Misra-Gries summary; self-contained so tasks need only pandas."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def prune(counts: pd.Series) -> pd.Series:
            # Subtract the (k+1)-th largest count and keep the counters that stay positive.
            if len(counts) <= counters:
                return counts
            cut = counts.nlargest(counters + 1).iloc[-1]
            return counts[counts > cut] - cut

        counts: pd.Series | None = None
        total = 0
        for batch in batches:
            total += len(batch)
            c = batch["tel_num"].value_counts()
            counts = c if counts is None else counts.add(c, fill_value=0)
            if len(counts) > 4 * counters:
                counts = prune(counts)
        if counts is not None and len(counts):
            counts = prune(counts)
            yield pd.DataFrame({"tel_num": counts.index.astype(object),
                                "est": counts.values.astype("int64")})
        yield pd.DataFrame({"tel_num": [None], "est": [total]})
    return summarise


def approx_top_numbers(spark: SparkSession, base: str, k: int = 30,
                       counters: int = SUMMARY_COUNTERS, min_share: float = 0.01) -> DataFrame:
    """Approximate most frequent tokens from mergeable Misra-Gries summaries.

    Each partition keeps at most ``counters`` counters; a count is
    underestimated by at most (partition tokens) / (counters + 1), so the
    summed estimate is low by at most N / (counters + 1) for N tokens. Tokens
    whose estimate reaches ``min_share`` of N, minus that error bound, are
    reported, at most ``k``, largest estimate first.
    """
    summaries = _tokens(spark, base).mapInPandas(_partition_summary(counters),
                                                 "tel_num string, est long")
    merged = summaries.groupBy("tel_num").agg(F.sum("est").alias("est"))
    # The NULL token carries N, the largest value, so it is always among the first k + 1.
    top = merged.orderBy(F.desc("est"), F.asc_nulls_first("tel_num")).limit(k + 1)
    n = F.max(F.when(F.col("tel_num").isNull(), F.col("est"))).over(Window.partitionBy())
    bound = n * (F.lit(min_share) - F.lit(1.0) / (counters + 1))
    top = top.withColumn("_bound", bound).filter(
        F.col("tel_num").isNotNull() & (F.col("est") >= F.col("_bound")))
    return (top.orderBy(F.desc("est"), F.asc("tel_num")).limit(k)
            .select("tel_num", F.col("est").cast("long").alias("est_cnts")))
