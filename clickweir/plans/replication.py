"""Copy the files listed in manifests to another container and verify each copy."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickweir.sources.cluster import repartition_across_cores
from clickweir.sources.file_tasks import Folder, map_files
from clickweir.sources.inventory import list_files
from clickweir.sources.manifests import (
    list_manifest_source_files,
    select_files,
    with_selected_totals,
)
from clickweir.sources.scratch import checkpoint_eagerly
from clickweir.sources.staged_container import StagedContainer
from clickweir.sources.storage import make_folder, qualify_path, stored

_FILE_METRICS_SCHEMA = """
    file_path string, source_bytes bigint, replica_bytes bigint, source_digest string,
    replica_digest string"""
_STATUS_SQL = """CASE WHEN replica_bytes IS NULL THEN 'missing'
                      WHEN source_bytes IS NULL THEN 'extra'
                      WHEN source_bytes = replica_bytes AND source_digest = replica_digest THEN 'ok'
                      ELSE 'mismatch' END AS status"""


@dataclass(frozen=True)
class ReplicationResult:
    """The persisted result of a replication run.

    ``files`` contains the ``status``, sizes and digests of every selected file. ``problems`` contains
    the manifest lines that fail validation (``invalid``) or match no files (``no_files``).
    """

    files: DataFrame
    problems: DataFrame


def replicate(
    manifest_lines: DataFrame, source: str, destination: str, report_folder: str
) -> ReplicationResult:
    """Copy the files selected by parsed manifest lines to the same paths under ``destination``.

    Every copy is read back and verified by size and SHA-256 digest. Files with a matching copy are
    skipped, so the job is idempotent and safe to restart. The source is never modified.
    """
    spark = manifest_lines.sparkSession
    _require_separate_containers(spark, source, destination)
    make_folder(spark, destination)
    manifest_lines = checkpoint_eagerly(manifest_lines)
    source_files = checkpoint_eagerly(
        list_manifest_source_files(manifest_lines, source)
    )
    selected_files = repartition_across_cores(
        select_files(source_files, manifest_lines).select("file_path"), "file_path"
    )
    problems = (
        with_selected_totals(manifest_lines, source_files)
        .filter("NOT is_valid OR files = 0")
        .selectExpr(
            "manifest",
            "line_number",
            "fields",
            "if(is_valid, 'no_files', 'invalid') AS problem",
        )
    )
    file_metrics = map_files(
        selected_files, _copy_file, _FILE_METRICS_SCHEMA, source, destination
    )
    return ReplicationResult(
        _write_verification_results(file_metrics, report_folder),
        stored(problems, f"{report_folder}/problems"),
    )


def verify(
    spark: SparkSession, source: str, replica: str, report_folder: str
) -> DataFrame:
    """Compare two containers file by file and write the results.

    ``status`` is ``ok``, ``mismatch``, ``missing`` (no replica) or ``extra`` (no source).
    """
    _require_separate_containers(spark, source, replica)
    paths = (
        list_files(spark, source).union(list_files(spark, replica)).select("file_path")
    )
    file_metrics = map_files(
        repartition_across_cores(paths, "file_path").distinct(),
        _compare_file,
        _FILE_METRICS_SCHEMA,
        source,
        replica,
    )
    return _write_verification_results(file_metrics, report_folder)


def _write_verification_results(
    file_metrics: DataFrame, report_folder: str
) -> DataFrame:
    """Write results partitioned by status, so ``files/status=ok`` lists the removable source files."""
    results_df = file_metrics.selectExpr("*", _STATUS_SQL)
    path = f"{report_folder}/files"
    results_df.write.parquet(path, partitionBy="status")
    return results_df.sparkSession.read.schema(results_df.schema).parquet(path)


def compute_digests(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``size_bytes`` and SHA-256 ``digest`` of every file in a container."""
    files = repartition_across_cores(list_files(spark, root), "file_path")
    schema = "file_path string, stored_bytes bigint, stored_digest string"
    return map_files(files, _describe_file, schema, root).toDF(
        "file_path", "size_bytes", "digest"
    )


def get_removable_sources(verification_df: DataFrame) -> DataFrame:
    """Return the paths of source files that have a verified copy and are safe to delete."""
    return verification_df.filter("status = 'ok'").select("file_path")


def move(
    manifest_lines: DataFrame,
    source: StagedContainer,
    destination: str,
    report_folder: str,
) -> ReplicationResult:
    """Replicate from a staged container, then delete the source files that have a verified copy.

    An interrupted run can be resumed because moved files are no longer in the source. For any other
    container, call ``replicate`` and pass the result of ``get_removable_sources`` to the container's owner.
    """
    result = replicate(manifest_lines, source.root, destination, report_folder)
    source.remove(get_removable_sources(result.files))
    return result


def _require_separate_containers(
    spark: SparkSession, source: str, replica: str
) -> None:
    """Reject identical source and replica paths, for which verification would always pass."""
    if qualify_path(spark, source) == qualify_path(spark, replica):
        raise ValueError(f"source and replica are both {source}")


def _describe_file(file: dict, container: Folder) -> Iterator[dict]:
    yield {**file, **_measure_file(container, file["file_path"], "stored")}


def _compare_file(file: dict, source: Folder, replica: Folder) -> Iterator[dict]:
    path = file["file_path"]
    yield {
        **file,
        **_measure_file(source, path, "source"),
        **_measure_file(replica, path, "replica"),
    }


def _copy_file(file: dict, source: Folder, replica: Folder) -> Iterator[dict]:
    path = file["file_path"]
    if replica.has_file(path):
        (comparison,) = _compare_file(file, source, replica)
        if comparison.get("source_digest") == comparison["replica_digest"]:
            yield comparison
            return
    accumulator = _DigestAccumulator("source")
    replica.write(path, map(accumulator.add, source.chunks(path)))
    yield {**file, **accumulator.reading(), **_measure_file(replica, path, "replica")}


def _measure_file(container: Folder, path: str, side: str) -> dict:
    if not container.has_file(path):
        return {}
    accumulator = _DigestAccumulator(side)
    for chunk in container.chunks(path):
        accumulator.add(chunk)
    return accumulator.reading()


class _DigestAccumulator:
    """Compute a file's size and SHA-256 digest incrementally. ``side`` prefixes the result keys."""

    def __init__(self, side: str) -> None:
        self._side = side
        self._length = 0
        self._digest = hashlib.sha256()

    def add(self, chunk: bytes) -> bytes:
        self._length += len(chunk)
        self._digest.update(chunk)
        return chunk

    def reading(self) -> dict:
        return {
            f"{self._side}_bytes": self._length,
            f"{self._side}_digest": self._digest.hexdigest(),
        }
