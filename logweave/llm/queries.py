"""The operators applied to whole stored tables: ``query(spark, base)`` reads ``<base>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.benchmark import with_benchmark_matches
from logweave.llm.centroids import cluster_vectors
from logweave.llm.language import train_language_model, with_language
from logweave.llm.line_runs import remove_repeated_runs
from logweave.llm.personal import KINDS, with_personal_spans
from logweave.llm.pieces import with_checked_pieces
from logweave.llm.quality import judge_quality
from logweave.llm.simhash import near_duplicates
from logweave.llm.token_files import read_token_files, write_token_files
from logweave.llm.vectors import whole_numbers
from logweave.session import stored_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def piece_model_path() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Base counts, distances to the language references and verdict of every document."""
    return judge_quality(documents(spark, base))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back its exact text."""
    docs = documents(spark, base).select("doc_id", "text")
    return with_checked_pieces(docs, piece_model_path()).select(
        "doc_id", "checked.pieces", F.size("checked.pieces").alias("n_pieces"),
        "checked.round_trip")


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return remove_repeated_runs(documents(spark, base))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, by doc_id, is never learned from."""
    docs = documents(spark, base).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs.drop("lang"), model).drop("text")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, base)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that documents hold, with the best matching window of each."""
    benchmark = spark.read.parquet(f"{base}/benchmark.parquet")
    docs = documents(spark, base).select("doc_id", "text")
    return with_benchmark_matches(docs, benchmark).select("doc_id", F.inline("benchmark_matches"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts by kind and all spans."""
    base_kinds = KINDS[:4]
    found = with_personal_spans(documents(spark, base).select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("personal_spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in base_kinds]
    plain = F.filter("personal_spans", lambda s: s["kind"].isin(base_kinds))
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("personal_spans")).alias("spans"))


def document_token_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents; position, length and checksum of each, read back."""
    folder = folder or stored_folder(spark, "token-files")
    write_token_files(documents(spark, base),
                      os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of every embedding, its distance to the centroid, and how tight the clusters are."""
    rows = spark.read.parquet(f"{base}/embeddings.parquet")
    return cluster_vectors(rows.select("vec_id", whole_numbers(F.col("embedding"), 1024, 64)
                                       .alias("vector")))
