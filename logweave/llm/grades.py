"""Grade documents with an ordinal regression learned from graded ratings.

A cumulative-link model has one weight for each hashed word, shared by all grades, and
ordered thresholds between the grades. It gives the expected grade and the probability
of reaching each grade, by which documents are selected. Words are taken as they stand
in lower case, and once more by their last three bytes, which shows endings and marks.

Defined cases: null and empty texts have no words and get the grade that the thresholds
alone give. Unrated documents (null) aren't learned from; without any rating there is no
model, all grades are null and no document is selected. Repeated rows get equal grades;
other columns pass through.
"""

from __future__ import annotations

from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.arrays import struct_lists

BUCKETS = 1 << 17
SAMPLE_DOCS = 8000
GRADE_TYPE = "array<struct<expected_grade:double,at_least:array<double>>>"
GRADE_FIELDS = {"expected_grade": pa.float64(), "at_least": pa.list_(pa.float64())}


def text_buckets(text: str | None) -> np.ndarray:
    """Buckets of the distinct words and word endings of a whole text."""
    words = set((text or "").lower().encode().split())
    endings = {w[-3:] for w in words}
    found = np.fromiter(map(crc32, words), np.int64, len(words))
    ends = np.fromiter(map(crc32, endings, repeat(7)), np.int64, len(endings))
    return np.unique(np.concatenate([found, ends]) % BUCKETS)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GradeModel:
    """Shared weights and ordered thresholds: P(grade > k) = sigmoid(score - threshold k)."""

    def __init__(self, buckets: list[np.ndarray], grades: list[int], steps: int = 250,
                 penalty: float = 1e-4):
        self.grades = sorted(set(grades))
        n, levels = len(grades), len(self.grades) - 1
        above = np.searchsorted(self.grades, grades)[:, None] > np.arange(levels)
        row = np.repeat(np.arange(n), [len(b) for b in buckets])
        column = np.concatenate([*buckets, np.array([], np.int64)]).astype(np.int64)
        documents = np.bincount(column, minlength=BUCKETS)
        # Rare words tell more when they occur, but those in under five documents nothing.
        value = np.where(documents >= 5, 0.02 * np.log(n / np.maximum(documents, 1)), 0)
        scale = value[column]

        def scores(weights):
            return np.bincount(row, weights[column] * scale, n)

        def slopes(errors):
            return np.bincount(column, errors[row] * scale, BUCKETS) / n

        # Power iteration bounds the curvature, which gives the step length.
        direction, curvature = np.ones(BUCKETS), 1.0
        for _ in range(15):
            direction = slopes(scores(direction / max(np.linalg.norm(direction), 1e-12)))
            curvature = np.linalg.norm(direction)
        step = 1 / (curvature * max(levels, 1) / 4 + penalty)

        weights = ahead = np.zeros(BUCKETS)
        thresholds = ahead_t = np.linspace(-1, 1, levels) if levels else np.zeros(0)
        for k in range(steps):
            error = _sigmoid(scores(ahead)[:, None] - ahead_t) - above
            new = ahead - step * (slopes(error.sum(axis=1)) + penalty * ahead)
            new_t = np.sort(ahead_t + error.mean(axis=0))
            pace = k / (k + 3)
            ahead, ahead_t = new + pace * (new - weights), new_t + pace * (new_t - thresholds)
            weights, thresholds = new, new_t
        self.weights, self.thresholds = weights * value, thresholds

    def grade(self, text: str | None) -> tuple[float, list[float]]:
        """Expected grade, and the probability of at least each grade but the lowest."""
        tail = _sigmoid(self.weights[text_buckets(text)].sum() - self.thresholds)
        return float(self.grades[0] + np.diff(self.grades) @ tail), tail.tolist()


def train_grade_model(docs: DataFrame, ratings: DataFrame,
                      sample_docs: int = SAMPLE_DOCS) -> GradeModel | None:
    """Learn from a sample of about ``sample_docs`` ``ratings`` (doc_id, grade) of ``docs``."""
    @F.arrow_udf("array<int>")
    def buckets(text: pa.Array) -> pa.Array:
        return pa.array([text_buckets(t).astype(np.int32) for t in text.to_pylist()],
                        pa.list_(pa.int32()))

    # Sampled before the join, so the ratings are few enough to go to the texts.
    ratings = ratings.select("doc_id", "grade").filter("grade IS NOT NULL")
    chosen = ratings.sample(min(1.0, sample_docs / max(1, ratings.count())), seed=42)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = rows.select("grade", buckets("text").alias("buckets")).toArrow()
    if not found.num_rows:
        return None
    return GradeModel([x.values.to_numpy() for x in found["buckets"]], found["grade"].to_pylist())


def with_grades(docs: DataFrame, model: GradeModel | None, least_grade: int,
                least_probability: float = 0.5) -> DataFrame:
    """``docs`` with expected_grade, at_least (probabilities by grade) and selected: whether
    ``least_grade`` is reached with at least ``least_probability``. Columns of these names are
    replaced."""
    docs = docs.drop("expected_grade", "at_least")
    if model is None:
        return docs.withColumns({"expected_grade": F.lit(None).cast("double"),
                                 "at_least": F.lit(None).cast("array<double>"),
                                 "selected": F.lit(False)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(GRADE_TYPE)
    def grades(text: pa.Array) -> pa.Array:
        return struct_lists(([shared.value.grade(t)] for t in text.to_pylist()), GRADE_FIELDS)

    graded = docs.select("*", F.inline(grades("text")))
    place = sum(g < least_grade for g in model.grades)
    tail = F.lit(1.0) if place == 0 else F.coalesce(F.get("at_least", place - 1), F.lit(0.0))
    return graded.withColumn("selected", tail >= least_probability)
