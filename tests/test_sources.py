"""Round trips of the sources and sinks in fresh folders."""

from __future__ import annotations

import bz2
import tempfile
from logweave.sources.files import (
    read_delimited, read_lines, read_parquet, write_parquet, write_tsv, write_tuples,
)


def test_text_logs_bzip2(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with bz2.open(f"{folder}/part.bz2", "wt") as fh:
        fh.write("first line\nsecond\tline\n")
    rows = read_lines(spark, folder).collect()
    assert sorted(r.line for r in rows) == ["first line", "second\tline"]
    assert len({r.line_id for r in rows}) == 2 and all(r.received_at for r in rows)


def test_text_and_parquet_round_trips(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("a", 1), ("b", None)], "k string, n bigint")
    write_tsv(df, f"{folder}/tsv")
    back = read_delimited(spark, f"{folder}/tsv", ["k", "n"], "\t", {"n": "long"})
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1), ("b", None)]
    write_tuples(df, f"{folder}/tuples")
    assert sorted(r.value for r in spark.read.text(f"{folder}/tuples").collect()) == ["a,1", "b,"]
    write_parquet(df, f"{folder}/pq")
    assert read_parquet(spark, f"{folder}/pq").count() == 2
