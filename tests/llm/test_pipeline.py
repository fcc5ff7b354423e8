"""The whole corpus pipeline on small tables, and operators without anything to learn from."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm import grades, secret_scan
from tests.tables import write_tables

NAMES = ["runs", "lines_removed", "benchmark_matches", "pieces", "round_trip", "others", "document",
         "fingerprint", "kept"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(
    f"{name} string" for name in NAMES)
BENCHMARK = ([(1, "which of these seven made up words is the answer to our question here")],
             "item_id long, text string")


def prose(rng: random.Random, words: int) -> str:
    """Invented sentences, one on each line."""
    known = [f"{a}{b}" for a in ("wal", "ser", "min", "tor", "pan", "lud") for b in
             ("der", "ing", "o", "est", "ic", "al", "um")] + ["the", "and", "of", "to"] * 4
    text = [rng.choice(known) for _ in range(words)]
    return "\n".join(" ".join(text[i:i + 12]) + "." for i in range(0, words, 12))


def test_whole_pipeline(spark):
    rng = random.Random(8)
    passage = prose(rng, 72)
    texts = [prose(rng, 150) for _ in range(12)]
    texts += [texts[0], prose(rng, 90) + "\n" + passage, prose(rng, 90) + "\n" + passage,
              prose(rng, 120) + "\n" + BENCHMARK[0][0][1], "too short", None, ""]
    rows = [(i, t, "en", "web", len(t or ""), *["own"] * len(NAMES)) for i, t in enumerate(texts)]
    base = write_tables(spark, documents=(rows, SCHEMA), benchmark=BENCHMARK)
    out = corpus_pipeline.run(spark, base)
    got = {r.doc_id: r for r in out.collect()}
    # All lines of the copy of the first text are deleted; its row stays, without text.
    assert got.pop(12).text == ""
    assert set(got) == set(range(12)) | {13, 14}
    assert passage in got[13].text and passage not in got[14].text
    assert got[14].n_chars == len(got[14].text)
    assert all(r.round_trip is True and len(r.pieces) > 50 for r in got.values())
    assert all(r[name] == "own" for r in got.values() for name in NAMES
               if name not in ("pieces", "round_trip"))
    assert len(out.columns) == len(set(out.columns)) == len(SCHEMA.split(", "))


def test_pipeline_of_an_empty_table_leaves_one_table(spark):
    shared = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    before = set(os.listdir(shared)) if os.path.isdir(shared) else set()
    base = write_tables(spark, documents=([], SCHEMA), benchmark=BENCHMARK)
    assert corpus_pipeline.run(spark, base).count() == 0
    assert [d.rsplit("-", 1)[0] for d in set(os.listdir(shared)) - before] == ["encoding"]


def test_without_ratings_nothing_is_selected(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for ratings in (docs.select("doc_id", F.lit(None).cast("int").alias("grade")),
                    docs.limit(0).withColumn("grade", F.lit(1))):
        rows = grades.with_grades(docs, grades.train_grade_model(docs, ratings), 1).collect()
        assert [(r.expected_grade, r.at_least, r.selected) for r in rows] == [(None, None, False)] * 2


@pytest.mark.parametrize("label", [None, 0, 1])
def test_findings_of_one_label_or_none(spark, label):
    # A token made up for the test.
    docs = spark.createDataFrame([(1, 'token = "0123456789abcdef0123"', None), (2, None, None)],
                                 "doc_id long, text string, source string")
    found = secret_scan.candidates(docs).withColumn("label", F.lit(label).cast("int"))
    rows = secret_scan.find_secrets(docs, secret_scan.train_secret_model(found)).collect()
    assert [(r.probability, r.is_secret) for r in rows] == {
        None: [], 0: [(0.0, False)], 1: [(1.0, True)]}[label]
