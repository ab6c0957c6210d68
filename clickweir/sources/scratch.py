"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickweir.sources.cluster import is_local_mode
from clickweir.sources.storage import qualify_path, staging_area, stored

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCOPE_PROPERTY = "clickweir.scratchScope"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    The directory must be configured except in local mode, which falls back to a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clickweir-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a scratch folder under the shared folder."""
    parent = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or get_shared_folder(
        spark
    )
    return qualify_path(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    sc = spark.sparkContext
    parent = get_shared_folder(spark)
    previous_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with staging_area(spark, parent) as staging_name:
        sc.setLocalProperty(_SCOPE_PROPERTY, f"{parent}/{staging_name}")
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, previous_scope)


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame eagerly so that later actions do not recompute it or repeat side effects."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    Unlike a checkpoint, the table has size statistics, which Spark checks against its broadcast
    threshold before it shuffles the other side of a join.
    """
    return stored(rows, scratch_folder(rows.sparkSession, "table"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
