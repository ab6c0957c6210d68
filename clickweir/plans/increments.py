"""Incremental loads that upsert numbered increments into keyed tables.

Merges are idempotent: an increment whose id has already been applied is a no-op, so an
interrupted job can safely be restarted.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickweir.operators.merges import (
    RECORD_KEY,
    to_event_versions,
    first_copies,
    latest_records,
    to_record_versions,
)
from clickweir.sources.batch_table import BatchTable
from clickweir.sources.extracts import read_extracts
from clickweir.sources.keyed_table import KeyedTable


def split_into_increments(
    df: DataFrame, time_col: str, cutoffs: Sequence[datetime]
) -> dict[int, DataFrame]:
    """Split rows into numbered increments by time; a row exactly at a cutoff goes to the later one."""
    boundary_filters = [
        lit(True),
        *(col(time_col) >= cutoff for cutoff in cutoffs),
        lit(False),
    ]
    return dict(
        enumerate(df.filter(start & ~end) for start, end in pairwise(boundary_filters))
    )


def merge_events(increments: Mapping[int, DataFrame], path: str) -> KeyedTable:
    """Upsert appended events into a table keyed by event id, deduplicating resends and retries."""
    for increment_id, events in sorted(increments.items()):
        versions = to_event_versions(events)
        table = KeyedTable(
            events.sparkSession, path, versions.schema, ["event_id"], first_copies
        )
        table.merge(versions, increment_id)
    return table


def merge_extracts(
    increments: Mapping[int, DataFrame], root: str, output_dir: str
) -> KeyedTable:
    """Upsert extract files, listed with their path components, keeping each record's latest version.

    Invalid records are quarantined with their raw text in ``unsound``, next to the table.
    """
    for increment_id, files in sorted(increments.items()):
        spark = files.sparkSession
        records = read_extracts(files, root)
        invalid = records.filter("NOT is_sound").select("file_path", "text")
        BatchTable(spark, f"{output_dir}/unsound", invalid.schema, "json").append(
            invalid, f"increment-{increment_id}"
        )
        versions = to_record_versions(records)
        table = KeyedTable(
            spark, f"{output_dir}/table", versions.schema, RECORD_KEY, latest_records
        )
        table.merge(versions, increment_id)
    return table
