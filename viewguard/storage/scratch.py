"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from viewguard.session import is_local, unless_configured
from viewguard.storage.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Let AQE coalesce cached partitions; otherwise even tiny DataFrames keep all shuffle partitions.
_CACHE_REPARTITION_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    root = _temporary_root.get() or f"{_get_checkpoint_dir(spark)}/viewguard"
    return f"{root}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch paths that this thread created within the block.

    Use for work that writes its results before the block ends, such as a micro-batch.
    """
    with Folder(spark, _get_checkpoint_dir(spark)).temporary("viewguard") as path:
        token = _temporary_root.set(path)
        try:
            yield
        finally:
            _temporary_root.reset(token)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, lets several branches share one
    computation, and gives the planner accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count, computed in the same pass."""
    observed_df, observation = counted(rows)
    return materialize(observed_df, prefix), observation.get["rows"]


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, prefix)
    with temporary_scratch(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def counted(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an observation whose ``rows`` metric counts them on the first action."""
    observation = Observation()
    return rows.observe(observation, count("*").alias("rows")), observation


@contextmanager
def cached(rows: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block.

    If ``eager``, populate the cache up front so that concurrent actions can share it.
    Otherwise the block's first action populates it and should not run concurrently with others.
    """
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[None]:
    """Lazily persist ``rows`` to executor disks for the duration of the ``with`` block."""
    with unless_configured(rows.sparkSession, _CACHE_REPARTITION_SETTINGS):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewguard-"))
    return sc.getCheckpointDir()
