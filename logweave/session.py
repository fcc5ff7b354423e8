"""Session helpers: a sensible local session and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Folders written by ``stored`` inside the innermost open ``temporary_tables`` block.
_block_tables: ContextVar[list[str] | None] = ContextVar("block_tables", default=None)


def build_session(master: str = "local[*]", app_name: str = "logweave",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed joins are split at run time; the session time zone is UTC because
    every log time in these jobs is read as UTC. Streams keep their state on disk.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh temporary
    folder; on a cluster a machine-local folder would be invisible to the
    other executors, so there the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="logweave-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _table_dir(spark: SparkSession, name: str, block: list[str] | None) -> str:
    path = run_dir(spark, name)
    if block is not None:
        block.append(path)
    return path


def _write_table(df: DataFrame, name: str, block: list[str] | None) -> DataFrame:
    path = _table_dir(df.sparkSession, name, block)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a table in the shared folder and read back.

    Later steps reread the rows instead of computing them again, also after
    an executor is lost. The table stays until an enclosing
    :func:`temporary_tables` block ends.
    """
    return _write_table(df, name, _block_tables.get())


def stored_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder that goes with the tables of :func:`stored`, for files written otherwise."""
    return _table_dir(spark, name, _block_tables.get())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Remove the tables that :func:`stored` writes inside the block when the block ends.

    Results must be written before that. The block yields a function like
    ``stored`` for results that outlive it; those belong to the enclosing block,
    if there is one.
    """
    outer, own = _block_tables.get(), []
    token = _block_tables.set(own)
    try:
        yield lambda df, name: _write_table(df, name, outer)
    finally:
        _block_tables.reset(token)
        for folder in own:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Shuffles of jobs that run inside the block have ``count`` partitions, which stay apart.

    For steps that make many more rows than they read, where partitions chosen by the size
    of the input would each hold too much.
    """
    own = {"spark.sql.shuffle.partitions": str(count),
           "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in own}
    try:
        for key, value in own.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
