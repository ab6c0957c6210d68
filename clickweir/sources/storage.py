"""Utilities for the cluster's file system.

Output is never overwritten. It is written to a hidden staging folder and renamed into place, so commits
are atomic and existing output means that the step has completed. Like streaming checkpoints,
this requires a file system with atomic renames.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, regexp_replace, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweir.functions.urls import unescape_path

_SCHEME_AND_AUTHORITY = "^[^:/]+:(//[^/]*)?"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so that it resolves the same way on every node."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob, as streaming file sources require. Other paths are unchanged."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.isFile(hadoop_path):
        return path
    return f"{escape_glob(hadoop_path.getParent().toString() or '.')}/{{{hadoop_path.getName()}}}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_existing(spark: SparkSession, path: str) -> None:
    """Raise FileNotFoundError if the path is missing, so that a mistyped path is not treated as empty input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def count_files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the count and total size in bytes of the files at or under a path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_paths(reader: DataFrameReader, root: str, paths: Iterable[str]) -> DataFrame:
    """Load files or folders under a root, adding each row's ``file_path`` relative to that root."""
    df = reader.load([escape_glob(f"{root}/{path}") for path in paths])
    root_path = re.sub(
        _SCHEME_AND_AUTHORITY, "", qualify_path(df.sparkSession, root)
    ).rstrip("/")
    full_path = unescape_path(
        regexp_replace("_metadata.file_path", _SCHEME_AND_AUTHORITY, "")
    )
    return df.withColumn("file_path", substr(full_path, lit(len(root_path) + 2)))


def list_child_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Return the sorted child names that start with ``prefix``, or an empty list if the folder is missing."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if name.startswith(prefix))


@contextmanager
def staging_area(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique name for a staging folder in ``parent`` that Spark's readers ignore.

    The folder is deleted on exit. Its name is unique, so it can only hold data written by the block.
    """
    staging_name = f"_staged-{uuid.uuid4().hex}"
    try:
        yield staging_name
    finally:
        file_system, staging_path = _get_fs_and_path(spark, f"{parent}/{staging_name}")
        file_system.delete(staging_path, True)


def write_if_absent(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    subfolders: Iterable[str] = (),
) -> bool:
    """Save to ``path`` atomically unless it exists. Return whether anything was written.

    The ``subfolders`` are created even if no rows are written to them.
    """
    file_system, target_path = _get_fs_and_path(spark, path)
    if file_system.exists(target_path):
        return False
    parent = target_path.getParent().toString()
    with staging_area(spark, parent) as staging_name:
        writer.save(f"{parent}/{staging_name}")
        for subfolder in subfolders:
            make_folder(spark, f"{parent}/{staging_name}/{subfolder}")
        commit_staged_folder(spark, f"{parent}/{staging_name}", path)
    return True


def commit_staged_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staging folder to its final path, which must not already exist."""
    file_system, target_path = _get_fs_and_path(spark, path)
    if file_system.exists(target_path) or not file_system.rename(
        _get_fs_and_path(spark, staging_path)[1], target_path
    ):
        raise OSError(f"could not rename {staging_path} to {path}")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_read_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Write a single text column as new UTF-8 text files, and read them back."""
    lines_df.write.text(path)
    return lines_df.sparkSession.read.text(path, lineSep="\n").toDF(*lines_df.columns)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the plan and needs no task to read."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), schema).limit(0)
