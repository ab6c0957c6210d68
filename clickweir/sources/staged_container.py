"""Storage containers staged from a DataFrame of file paths and contents."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from clickweir.sources.cluster import repartition_across_cores
from clickweir.sources.file_tasks import Folder, map_files
from clickweir.sources.scratch import checkpoint_eagerly, scratch_folder
from clickweir.sources.storage import make_folder


class StagedContainer:
    """A new scratch folder with one file for each row of ``file_path`` and ``content``.

    The library deletes files only from staged containers, and only files that it wrote itself.
    ``files`` lists the written files with ``size_bytes`` and all input columns except ``content``.
    """

    def __init__(self, contents_df: DataFrame) -> None:
        spark = contents_df.sparkSession
        self._root = scratch_folder(spark, "container")
        make_folder(spark, self._root)
        files_df = contents_df.withColumn(
            "size_bytes", octet_length("content").cast("bigint")
        )
        output_schema = files_df.drop("content").schema
        written_df = map_files(
            repartition_across_cores(files_df, "file_path"),
            _write_file,
            output_schema,
            self._root,
        )
        self._files = checkpoint_eagerly(written_df)

    @property
    def root(self) -> str:
        """The container's root path."""
        return self._root

    @property
    def files(self) -> DataFrame:
        """Metadata of the files as originally written."""
        return self._files

    def remove(self, paths_df: DataFrame) -> None:
        """Delete the staged files whose ``file_path`` is in ``paths_df``.

        Files are deleted individually and folders are left in place. Missing files are ignored.
        """
        to_delete_df = self._files.select("file_path").join(
            paths_df, "file_path", "left_semi"
        )
        map_files(
            repartition_across_cores(to_delete_df, "file_path"),
            _remove_file,
            to_delete_df.schema,
            self._root,
        ).count()


def _write_file(file: dict, container: Folder) -> Iterator[dict]:
    container.write(file["file_path"], [file.pop("content")])
    yield file


def _remove_file(file: dict, container: Folder) -> Iterator[dict]:
    if container.has_file(file["file_path"]):
        container.file_system.delete_file(container.path(file["file_path"]))
    yield file
