"""Helpers for cluster parallelism and performance tuning."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# By default, Spark launches one listing task per input folder, up to 10,000 tasks.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_count(spark: SparkSession) -> int:
    """Return the target parallelism for large jobs, allowing for executors that are not yet allocated."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_across_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all cores, for workloads where data size does not reflect processing cost."""
    return df.repartition(get_task_count(df.sparkSession), *columns)


@contextmanager
def tuned(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Temporarily set a performance-only Spark config, unless the session already sets it explicitly."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)
