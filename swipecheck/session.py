"""Session helpers and the scratch folder for tables and stream checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


def build_session(app_name: str = "swipecheck", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs expect: UTC, AQE and no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach.
    Only a local session without the setting uses a new folder in its warehouse.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage for tables and checkpoints"
        )
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch-{uuid.uuid4().hex[:12]}"
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    once and leaves a columnar table whose size Spark knows when it plans the
    next joins.  The files live in shared storage, so losing an executor
    afterwards does not lose them.
    """
    path = scratch_path(df.sparkSession, name)
    if (written := _intermediates.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _file_system(spark: SparkSession, folder: str) -> tuple:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Whether a folder exists, in whatever store its path names."""
    files, path = _file_system(spark, folder)
    return files.exists(path)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has written itself in this run."""
    files, path = _file_system(spark, folder)
    files.delete(path, True)


@contextmanager
def dropping_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`materialize` writes inside the block when it ends.

    Results must be written elsewhere before the block ends, since they may still read these tables.
    """
    written: list[str] = []
    token = _intermediates.set(written)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in written:
            delete_folder(spark, folder)
