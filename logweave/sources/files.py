"""File sources and sinks.

Log tables are stored one raw line per row (``line_id``, ``received_at``,
``line`` and, for access logs, ``site``). Facts are written as Parquet;
exports are plain text with tab- or comma-joined fields and no header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw text logs (plain or compressed, e.g. bzip2) into the stored log-table shape.

    Returns ``line_id`` (unique per line), ``received_at`` (the modification
    time of the file the line came from) and ``line``, so the jobs run on raw
    text folders as they do on stored tables.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Store a fact table as Parquet. The default mode refuses an existing path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Reload a stored fact table."""
    return spark.read.parquet(path)


def _text_line(cols: list[str | Column], sep: str) -> Column:
    return F.concat_ws(sep, *[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"),
                                         F.lit("")) for c in cols])


def write_tsv(df: DataFrame, path: str, cols: list[str] | None = None,
              mode: str = "errorifexists") -> None:
    """Write rows as tab-joined text lines, no header and no quoting."""
    cols = cols or df.columns
    df.select(_text_line(cols, "\t").alias("value")).write.mode(mode).text(path)


def write_tuples(df: DataFrame, path: str, cols: list[str] | None = None,
                 mode: str = "errorifexists") -> None:
    """Write rows as comma-joined text lines such as ``imei,logins,seconds``."""
    cols = cols or df.columns
    df.select(_text_line(cols, ",").alias("value")).write.mode(mode).text(path)


def read_delimited(spark: SparkSession, path: str, names: list[str], sep: str,
                   types: dict[str, str] | None = None) -> DataFrame:
    """Read back text written by :func:`write_tsv` or :func:`write_tuples`.

    Typed columns use ``try_cast``, so the empty field written for a NULL
    number reads back as NULL.
    """
    parts = F.split(F.col("value"), sep, -1)
    types = types or {}

    def field(i: int, name: str):
        value = F.get(parts, i)
        kind = types.get(name, "string")
        return (value if kind == "string" else value.try_cast(kind)).alias(name)

    return spark.read.text(path).select(*[field(i, n) for i, n in enumerate(names)])
