"""Readers and writers: stored log tables, Parquet facts, text exports, JDBC and catalog tables."""

from logweave.sources.files import (
    load_table, read_lines, read_parquet, write_parquet, write_tsv, write_tuples,
)

__all__ = ["load_table", "read_lines", "read_parquet", "write_parquet", "write_tsv", "write_tuples"]
