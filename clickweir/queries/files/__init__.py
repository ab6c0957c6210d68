"""Jobs that process files in storage containers staged from the ``stored_files`` table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from clickweir.functions.times import DAY, local_midnight
from clickweir.operators.deliveries import missing_days, summarize_record_changes
from clickweir.operators.enrich import with_visit_columns
from clickweir.plans.increments import merge_extracts, split_into_increments
from clickweir.plans.ingestion import rebuild_days
from clickweir.plans.replication import (
    compute_digests,
    move,
    get_removable_sources,
    replicate,
    verify,
)
from clickweir.queries.inputs import AS_OF, registry
from clickweir.sources.captured_files import validate_avro_files, read_captured_messages
from clickweir.sources.extracts import read_extracts
from clickweir.sources.inventory import list_files, with_path_parts
from clickweir.sources.manifests import (
    list_manifest_source_files,
    parse_manifest_lines,
    read_manifests,
    select_files,
    with_selected_totals,
)
from clickweir.sources.scratch import checkpoint_eagerly, scratch_folder
from clickweir.sources.staged_container import StagedContainer
from clickweir.sources.storage import stored
from clickweir.sources.tables import EVENT_POSITION_KEY, HUB_KEY, PARTITION, read_table

# Extracts modified at or after this timestamp belong to the second increment.
SECOND_INCREMENT_START = datetime(2024, 1, 24, tzinfo=UTC)


def _read_stored_files(spark: SparkSession, folder: str, container: str) -> DataFrame:
    files = read_table(spark, folder, "stored_files")
    return files.filter(col("container") == container).drop("container")


def _stage_container(
    spark: SparkSession, folder: str, container: str = "source"
) -> StagedContainer:
    return StagedContainer(_read_stored_files(spark, folder, container))


def _list_source_files(spark: SparkSession, folder: str) -> DataFrame:
    files = _read_stored_files(spark, folder, "source")
    return with_path_parts(
        files.selectExpr("file_path", "bigint(length(content)) AS size_bytes")
    )


def _read_manifest_lines(
    spark: SparkSession, folder: str, now: datetime, kind: str | None = None
) -> DataFrame:
    """Stage manifests as files and parse their lines, optionally filtering by ``kind``."""
    manifests = read_table(spark, folder, "copy_manifests")
    if kind:
        manifests = manifests.filter(col("kind") == kind)
    named_manifests = manifests.withColumn(
        "manifest", format_string("manifest%d.txt", "manifest_id")
    )
    container = StagedContainer(
        named_manifests.selectExpr(
            "manifest AS file_path", "encode(content, 'UTF-8') AS content"
        )
    )
    manifest_lines = read_manifests(spark, container.root).join(
        named_manifests.drop("content"), "manifest"
    )
    return parse_manifest_lines(manifest_lines, local_midnight(now).date())


def _list_selected_files(
    manifest_lines: DataFrame, source: StagedContainer
) -> DataFrame:
    manifest_lines = checkpoint_eagerly(manifest_lines)
    return select_files(
        checkpoint_eagerly(list_manifest_source_files(manifest_lines, source.root)),
        manifest_lines,
    )


def _read_archived_messages(files: DataFrame, source: StagedContainer) -> DataFrame:
    """Read messages from archive files and write a validation report that identifies unreadable files."""
    report_folder = scratch_folder(files.sparkSession, "archive-report")
    return read_captured_messages(
        stored(validate_avro_files(files, source.root), report_folder), source.root
    )


def manifest_load(spark: SparkSession, folder: str, now: datetime = AS_OF) -> DataFrame:
    """Return each manifest line with defaults applied, a validity flag and totals for its matching files."""
    manifest_lines = checkpoint_eagerly(_read_manifest_lines(spark, folder, now))
    return with_selected_totals(
        manifest_lines, _list_source_files(spark, folder)
    ).selectExpr(
        "manifest_id",
        "line_number",
        "kind",
        "is_valid",
        "table_name",
        "string(start_date) AS start_date",
        "string(end_date) AS end_date",
        *HUB_KEY,
        "date_pattern",
        "files",
        "total_bytes",
    )


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List all source and replica files with the table, hub, partition and date parsed from each path."""
    source_files, replica_files = (
        list_files(spark, _stage_container(spark, folder, container).root).withColumn(
            "container", lit(container)
        )
        for container in ("source", "replica")
    )
    return with_path_parts(source_files.union(replica_files)).select(
        "container",
        "file_path",
        "size_bytes",
        "layout",
        "table_name",
        *PARTITION,
        "folder_date",
        "capture_time",
    )


def extract_replicate(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Copy the extracts listed in manifests to the replica container and return its file inventory."""
    source = _stage_container(spark, folder)
    replica = _stage_container(spark, folder, "replica")
    manifest_lines = _read_manifest_lines(spark, folder, now, "table")
    result = replicate(
        manifest_lines, source.root, replica.root, scratch_folder(spark, "replication")
    )
    return (
        compute_digests(spark, replica.root)
        .join(result.files, "file_path", "left")
        .selectExpr(
            "file_path", "status IS NOT NULL AS selected", "size_bytes", "digest"
        )
    )


def archive_replicate(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the raw archives listed in manifests to a new container and return its file inventory."""
    destination = scratch_folder(spark, "container")
    manifest_lines = _read_manifest_lines(spark, folder, AS_OF, "archive")
    replicate(
        manifest_lines,
        _stage_container(spark, folder).root,
        destination,
        scratch_folder(spark, "replication"),
    )
    return with_path_parts(compute_digests(spark, destination)).select(
        "file_path", *PARTITION, "folder_date", "size_bytes", "digest"
    )


def extract_move(spark: SparkSession, folder: str, now: datetime = AS_OF) -> DataFrame:
    """Move the extracts listed in manifests to a new container and return both file inventories.

    Simulates a restart: the first run stops after copying; the second verifies the copies and deletes the sources.
    """
    source = _stage_container(spark, folder)
    destination = scratch_folder(spark, "container")
    manifest_lines = _read_manifest_lines(spark, folder, now, "table")
    replicate(
        manifest_lines, source.root, destination, scratch_folder(spark, "replication")
    )
    move(manifest_lines, source, destination, scratch_folder(spark, "move"))
    remaining_files, moved_files = (
        compute_digests(spark, root).select(
            "file_path", lit(location).alias("location"), "size_bytes", "digest"
        )
        for location, root in (("source", source.root), ("destination", destination))
    )
    return remaining_files.union(moved_files)


def copy_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Verify the replica against its source, then delete the source files that have a matching copy."""
    source = _stage_container(spark, folder)
    replica = _stage_container(spark, folder, "replica")
    verification_df = verify(
        spark, source.root, replica.root, scratch_folder(spark, "verification")
    )
    source.remove(get_removable_sources(verification_df))
    return verification_df.join(
        list_files(spark, source.root), "file_path", "left"
    ).selectExpr(
        "file_path",
        "status",
        "source_bytes",
        "replica_bytes",
        "source_digest",
        "replica_digest",
        "size_bytes IS NOT NULL AS source_remains",
    )


def dated_extract_scan(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return all typed records from the manifests' CSV and JSON extracts; invalid ones are also quarantined."""
    source = _stage_container(spark, folder)
    files = _list_selected_files(
        _read_manifest_lines(spark, folder, now, "table"), source
    )
    records = read_extracts(files, source.root)
    records.filter("NOT is_sound").write.json(scratch_folder(spark, "unsound-records"))
    return records.drop("text")


def extract_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all extracts in two increments into a table with the latest version of each record."""
    source = _stage_container(spark, folder)
    increments = split_into_increments(
        with_path_parts(source.files), "modified_at", [SECOND_INCREMENT_START]
    )
    return merge_extracts(
        increments, source.root, scratch_folder(spark, "current-records")
    ).read()


def extract_missing_days(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the dates through yesterday for which a table's daily extract is missing."""
    return missing_days(
        _list_source_files(spark, folder), local_midnight(now).date() - DAY
    )


def extract_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, changed, unchanged and outdated extract records per table and day."""
    source = _stage_container(spark, folder)
    return summarize_record_changes(
        read_extracts(with_path_parts(source.files), source.root)
    )


def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read messages from the raw archive files listed in manifests."""
    source = _stage_container(spark, folder)
    files = _list_selected_files(
        _read_manifest_lines(spark, folder, AS_OF, "archive"), source
    )
    return _read_archived_messages(files, source).selectExpr(
        "* EXCEPT (body)", "sha2(body, 256) AS body_digest"
    )
