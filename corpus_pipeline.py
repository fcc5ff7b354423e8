"""From raw documents to the token ids of a training corpus, in five stages.

Each stage takes all documents that the stage before it kept. Its result is written as
Parquet to the shared folder and read again, so a lost executor costs one stage at most.
Only the result of the last stage stays there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.benchmark import with_benchmark_matches
from logweave.llm.line_runs import remove_repeated_runs
from logweave.llm.pieces import with_checked_pieces
from logweave.llm.quality import keep_sound
from logweave.llm.queries import piece_model_path
from logweave.llm.simhash import keep_one_of_each
from logweave.session import temporary_tables


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns in one, where their names clash with no result."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others).alias("document"))


def unpacked(docs: DataFrame, columns: list[str]) -> list[Column]:
    """The ``columns`` that :func:`packed` put together, in their order."""
    return [docs[c] if c in ("doc_id", "text") else docs["document"][c].alias(c) for c in columns]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_sound(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document has; n_chars follows the text."""
    edited = remove_repeated_runs(packed(docs))
    kept = edited.select(*unpacked(edited, docs.columns), F.col("lines_removed").alias("_removed"))
    if "n_chars" not in docs.columns:
        return kept.drop("_removed")
    return kept.withColumn("n_chars", F.when(F.col("_removed") > 0, F.length("text").cast("long"))
                           .otherwise(F.col("n_chars"))).drop("_removed")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    searched = with_benchmark_matches(packed(docs), benchmark)
    return searched.filter(F.size("benchmark_matches") == 0).select(
        *unpacked(searched, docs.columns))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of each text, and whether decoding them gives back exactly that text.

    They replace columns of the same names, ``pieces`` and ``round_trip``.
    """
    kept = [c for c in docs.columns if c.lower() not in ("pieces", "round_trip")]
    encoded = with_checked_pieces(packed(docs), piece_model_path())
    return encoded.select(*unpacked(encoded, kept), "checked.*")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *earlier, (last_name, last) = STAGES
    with temporary_tables(spark) as keep:
        for name, stage in earlier:
            with temporary_tables(spark) as keep_docs:
                docs = keep_docs(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        return keep(last(spark, docs, sf_dir), last_name)
