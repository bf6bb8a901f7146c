"""Shared storage that jobs use to truncate lineage and, by default, to write their outputs."""

import gc
import logging
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from trailcast.sources.files import resolve_hadoop_path, get_size_bytes

log = logging.getLogger(__name__)

LOCAL_FOLDER_VARIABLE = "TRAILCAST_LOCAL_DIR"

_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may go without one. It then uses ``TRAILCAST_LOCAL_DIR``, or else its warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/trailcast/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir`` if set, otherwise a new path under the shared folder."""
    folder = output_dir.rstrip("/") if output_dir else new_scratch_folder(spark, prefix)
    log.info("Outputs go to %s", folder)
    return folder


def write_and_reload(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` using the writer ``options``, and read it back."""
    df.write.options(**(options or {})).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table in the shared folder and read it back.

    The table survives executor loss, truncates lineage and gives the planner accurate size statistics, so it is
    broadcast only if actually small. It is deleted when the enclosing ``scratch_scope`` or the application exits.
    """
    path = new_scratch_folder(df.sparkSession, "scratch")
    _scoped_tables.get([]).append(path)
    materialized_df = write_and_reload(df, path)
    file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that ``materialize`` created within the block."""
    scratch_paths: list[str] = []
    token = _scoped_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the block. On exit, immediately unpersist it and delete its upstream shuffle files."""
    rdd = df.persist().rdd
    try:
        yield df
    finally:
        df.unpersist(blocking=True)
        rdd.cleanShuffleDependencies(blocking=True)


def release_shuffles(spark: SparkSession) -> None:
    """Run garbage collection on the driver, since Spark only cleans up unreferenced shuffle files after a GC."""
    gc.collect()
    spark._jvm.System.gc()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in Spark's internal row format, which suits dense vectors. ``scratch_scope`` ignores it."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame of computed vectors, whose size the planner greatly underestimates."""
    return df.hint("merge")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the auto-broadcast join threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        estimated_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _has_few_splits(df: DataFrame, cores: int) -> bool:
    files = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(files) < cores:
        return False
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    min_split_bytes = min(conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes())
    return (
        sum(get_size_bytes(df.sparkSession, unquote(file)) for file in files)
        < cores * min_split_bytes
    )


def repartition_if_small(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition ``df`` across all cores before expensive per-row work. Passing a key avoids a local sort.

    Only inputs too small for one split per core are repartitioned, so large tables are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *unique_key) if _has_few_splits(df, cores) else df
