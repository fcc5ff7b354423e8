"""Line deduplication: delete runs of lines that already occurred earlier in the corpus.

A run counts when it holds at least ``min_words`` words. Texts are winnowed: for every
line, the shortest window of lines that starts there with that many words, and the
shortest that ends there, select the line with the smallest hash. Equal passages
select equal lines, so only lines that are selected twice or more can be part of a
repeated run. From those, matches are extended both ways, to each window that selected
the line: a window repeats if all its lines do, which a hash of them tells. The
windows of a longer match overlap, and their union covers it.

Order of occurrence is doc_id, then line number. A window that overlaps its own
earliest occurrence (one line many times in a row) stays, so a first copy always
survives whole. Lines without a word don't count: they never break a run, and go
with the lines around them.

Defined cases: a null text stays null and an empty one empty. A document that
only holds earlier runs keeps its row, with an empty text. A row without doc_id
comes first in order and is never edited. Rows that repeat a doc_id are edited
alike. Other columns pass through; an empty table gives an empty one.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.arrays import signed, struct_lists
from logweave.session import stored

WINDOW_FIELDS = {"content": pa.int64(), "first_line": pa.int32(), "last_line": pa.int32()}
SELECTED_TYPE = ("array<struct<fingerprint:bigint,"
                 "windows:array<struct<content:bigint,first_line:int,last_line:int>>>>")


def winnowed(text: str | None, min_words: int) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """The lines that the windows of a text select: each one's hash, and its windows as
    (content hash, first line, last line)."""
    lines = [(i, line, n) for i, line in enumerate((text or "").split("\n"))
             if (n := len(line.split()))]
    before = list(accumulate((n for _, _, n in lines), initial=0))
    if before[-1] < min_words:
        return []
    spans = set()
    for i in range(len(lines)):
        end = bisect_left(before, before[i] + min_words)
        if end <= len(lines):
            spans.add((i, end))
        start = bisect_right(before, before[i + 1] - min_words) - 1
        if start >= 0:
            spans.add((start, i + 1))
    hashes = np.array([xxhash.xxh3_64_intdigest(line) for _, line, _ in lines], np.uint64)
    packed, hashes = hashes.tobytes(), signed(hashes)
    spans = sorted(spans)
    content = signed(xxhash.xxh3_64_intdigest(packed[8 * a:8 * b]) for a, b in spans)
    selected = defaultdict(list)
    for (a, b), c in zip(spans, content):
        place = hashes.index(min(hashes[a:b]), a)
        selected[place].append((c, lines[a][0], lines[b - 1][0]))
    return [(hashes[place], windows) for place, windows in selected.items()]


def without_lines(text: str, runs: list[dict]) -> str:
    """``text`` without the lines of ``runs`` (first_line and last_line, both included)."""
    lines = text.split("\n")
    gone = bytearray(len(lines))
    for run in runs:
        a, b = run["first_line"], run["last_line"] + 1
        gone[a:b] = b"\1" * (b - a)
    return "\n".join(line for line, g in zip(lines, gone) if not g)


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """doc_id, first_line, last_line of every window that repeats an earlier one."""
    @F.arrow_udf(SELECTED_TYPE)
    def selected_lines(text: pa.Array) -> pa.Array:
        of_each = [winnowed(t, min_words) for t in text.to_pylist()]
        lines = [line for found in of_each for line in found]
        windows = struct_lists((w for _, w in lines), WINDOW_FIELDS)
        ends = pa.array(accumulate(map(len, of_each), initial=0), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
            [pa.array([h for h, _ in lines], pa.int64()), windows], ["fingerprint", "windows"]))

    selected = stored(docs.select("doc_id", F.inline(selected_lines("text"))), "selected-lines")
    # Both counts are stored before their join, so that the rows of a very common line or
    # passage can be split in it.
    repeated = stored(selected.groupBy("fingerprint").count().filter("count > 1")
                      .select("fingerprint"), "repeated-lines")
    found = stored(selected.join(repeated, "fingerprint")
                   .select("doc_id", "fingerprint", F.inline("windows")), "line-windows")
    key = ["fingerprint", "content"]
    earliest = stored(found.groupBy(*key)
                      .agg(F.count("*").alias("n"),
                           F.min(F.struct("doc_id", "first_line", "last_line")).alias("earliest"))
                      .filter("n > 1").select(*key, "earliest"), "earliest-windows")
    same_doc = F.col("doc_id").eqNullSafe(F.col("earliest.doc_id"))
    return (found.join(earliest, key)
            .filter(~same_doc | (F.col("first_line") > F.col("earliest.last_line")))
            .select("doc_id", "first_line", "last_line"))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as ``docs`` needs to have no such column."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def remove_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with edited texts and a column ``lines_removed``, which replaces one of that name."""
    docs = docs.drop("lines_removed")
    of_doc, new_text = free_name(docs, "runs"), free_name(docs, "edited")
    runs = (repeated_runs(docs, min_words).distinct().groupBy("doc_id")
            .agg(F.collect_list(F.struct("first_line", "last_line")).alias(of_doc)))

    @F.arrow_udf("string")
    def edited(text: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([t if t is None or not r else without_lines(t, r)
                         for t, r in zip(text.to_pylist(), runs.to_pylist())], pa.string())

    def lines(text: str):
        return F.length(text) - F.length(F.translate(text, "\n", "")) + 1

    joined = docs.join(runs, "doc_id", "left").withColumn(new_text, edited("text", of_doc))
    removed = F.when(F.col(of_doc).isNull() | F.col("text").isNull(), 0).otherwise(
        lines("text") - F.when(F.col(new_text) == "", 0).otherwise(lines(new_text)))
    return joined.select(*[F.col(new_text).alias("text") if c == "text" else F.col(c)
                           for c in docs.columns], removed.cast("int").alias("lines_removed"))
