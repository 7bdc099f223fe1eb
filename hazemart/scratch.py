"""Intermediate tables, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from hazemart.files import TemporaryFolder
from hazemart.session import is_single_machine

_scratch_dir_var: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. It must be configured except in local mode, which uses a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hazemart-"))
    return sc.getCheckpointDir()


@cache
def _get_session_temp_dir(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, cleaned up when the enclosing ``scratch_scope`` or the application exits."""
    scratch_dir = _scratch_dir_var.get() or _get_session_temp_dir(
        spark, get_checkpoint_dir(spark)
    )
    return f"{scratch_dir.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created inside the ``with`` block."""
    scratch_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scratch_dir_var.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_dir_var.reset(token)
        scratch_dir.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back with ``spark`` (by default the DataFrame's own session).

    This truncates the lineage, survives executor loss, enables column pruning in later passes and gives
    the planner accurate size statistics. Dictionary encoding is disabled to speed up writes and reads and to
    keep the on-disk size closer to the in-memory size, which matters for broadcast join decisions.
    """
    spark = spark or df.sparkSession
    return _store(df, spark, scratch_path(spark, "table"))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return _store(build_df(), spark, path)


def _store(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
