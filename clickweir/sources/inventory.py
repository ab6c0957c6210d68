"""List the files in a storage container as a DataFrame and parse metadata from their paths."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from clickweir.functions.sql_text import matches_sql
from clickweir.functions.times import (
    SECOND_PATTERN,
    parse_date_sql,
    parse_time_sql,
    utc_date,
)
from clickweir.sources.cluster import repartition_across_cores
from clickweir.sources.file_tasks import Folder, map_files
from clickweir.sources.storage import require_existing

# db/table/yyyy-MM-dd/rest
_EXTRACT_PATH_PATTERN = r"(?s)[^/]+/[^/]+/[^/]+/.+"
# namespace/hub/partition/yyyy/MM/dd/HH/mm/ss.avro
_ARCHIVE_PATH_PATTERN = r"[^/]+/[^/]+/\d+/\d{4}(/\d\d){5}\.avro"

# A null size_bytes marks a folder that has not been listed yet.
_ENTRY_SCHEMA = "file_path string, size_bytes bigint"


def list_files(
    spark: SparkSession, root: str, stage_depths: Sequence[int] = (2, 1, 3)
) -> DataFrame:
    """List the relative ``file_path`` and ``size_bytes`` of every file under ``root`` without opening any.

    Each stage descends the number of levels given in ``stage_depths``, then repartitions the entries.
    For an archive, the default stages end at the hub, partition and day levels, so no task lists more
    than one day of one partition.
    """
    return _list_entries(
        spark.range(0, 1, 1, 1).selectExpr("'' AS file_path"), root, stage_depths
    )


def list_files_in(
    folders_df: DataFrame, root: str, stage_depths: Sequence[int] = (1, 3)
) -> DataFrame:
    """Like ``list_files``, but only under the distinct relative paths in a single-column DataFrame."""
    return _list_entries(
        repartition_across_cores(folders_df.toDF("file_path"), "file_path").distinct(),
        root,
        stage_depths,
    )


def _list_entries(
    folders_df: DataFrame, root: str, stage_depths: Sequence[int]
) -> DataFrame:
    require_existing(folders_df.sparkSession, root)
    entries_df = folders_df.selectExpr(
        "file_path", "cast(NULL AS bigint) AS size_bytes"
    )
    for levels in stage_depths:
        entries_df = repartition_across_cores(
            map_files(
                entries_df, partial(_expand_entry, levels=levels), _ENTRY_SCHEMA, root
            ),
            "file_path",
        )
    return map_files(
        entries_df, partial(_expand_entry, levels=math.inf), _ENTRY_SCHEMA, root
    )


def _expand_entry(entry: dict, root: Folder, levels: float) -> Iterator[dict]:
    if entry["size_bytes"] is not None or not levels:
        yield entry
        return
    for file_info in root.children(entry["file_path"]):
        path = f"{entry['file_path']}/{file_info.base_name}".lstrip("/")
        if file_info.type == fs.FileType.File:
            yield {"file_path": path, "size_bytes": file_info.size}
        elif file_info.type == fs.FileType.Directory:
            yield from _expand_entry(
                {"file_path": path, "size_bytes": None}, root, levels - 1
            )


def with_path_parts(files_df: DataFrame) -> DataFrame:
    """Add metadata columns parsed from ``file_path``.

    ``layout`` is ``extract``, ``archive`` or ``other``. Extract paths populate ``table_name`` and
    ``folder_date``. Archive paths populate the hub and partition, ``date_fields`` (the raw year, month
    and day) and, if the path encodes a valid UTC timestamp, ``capture_time`` and ``folder_date``.
    """
    extract_date_sql = parse_date_sql("get(segments, 2)")
    raw_time_sql = """concat(array_join(slice(segments, 4, 3), '-'), ' ',
                             left(array_join(slice(segments, 7, 3), ':'), 8))"""
    classified_df = files_df.selectExpr(
        "*", "split(file_path, '/') AS segments"
    ).selectExpr(
        "*",
        f"""CASE WHEN {matches_sql("file_path", _ARCHIVE_PATH_PATTERN)} THEN 'archive'
                 WHEN {matches_sql("file_path", _EXTRACT_PATH_PATTERN)} AND {extract_date_sql} IS NOT NULL
                 THEN 'extract' ELSE 'other' END AS layout""",
    )
    parsed_df = classified_df.selectExpr(
        "*",
        "if(layout = 'extract', substring_index(file_path, '/', 2), NULL) AS table_name",
        "if(layout = 'archive', get(segments, 0), NULL) AS event_namespace",
        "if(layout = 'archive', get(segments, 1), NULL) AS event_hub",
        "if(layout = 'archive', try_cast(get(segments, 2) AS bigint), NULL) AS partition_id",
        "if(layout = 'archive', slice(segments, 4, 3), NULL) AS date_fields",
        f"if(layout = 'archive', {parse_time_sql(raw_time_sql, SECOND_PATTERN)}, NULL) AS capture_time",
    )
    extract_date = when(col("layout") == "extract", expr(extract_date_sql))
    return parsed_df.withColumn(
        "folder_date", extract_date.otherwise(utc_date("capture_time"))
    ).drop("segments")
