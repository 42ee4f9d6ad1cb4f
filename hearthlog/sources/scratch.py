"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from hearthlog.sources.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthlog-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage.

    Its data is deleted when the enclosing ``scratch_scope`` exits, or else on application exit.
    """
    return f"{_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so that long-running jobs do not leak storage."""
    with Folder(spark, _current_folder(spark)).temporary_subfolder("scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once.

    This truncates the lineage and gives Spark accurate size statistics. A later join then
    broadcasts the rows if they are under the broadcast threshold, and shuffles them otherwise.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and, in the same pass, count all rows or those meeting ``condition``."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized = materialize(rows.observe(observation, count_expr.alias("n")))
    return materialized, observation.get["n"]


def _current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _application_folder(
        spark, get_checkpoint_folder(spark)
    )


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    return Folder(spark, parent).subfolder_until_exit("hearthlog")
