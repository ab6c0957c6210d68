"""Distributed file operations: Spark distributes paths to tasks and Arrow file systems perform the I/O.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and load whole
files into memory. Replication must handle every file regardless of size, so it uses this module instead.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweir.sources.storage import qualify_path

CHUNK_BYTES = 2**20
FILE_PATH_COLUMN = "_file_path"
_OUTPUT_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class Folder:
    """Executor-side file system access, scoped to a root folder."""

    file_system: fs.FileSystem
    root: str

    @classmethod
    def open(cls, uri: str) -> "Folder":
        """Open the folder at a fully qualified Hadoop URI."""
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            return cls(fs.LocalFileSystem(), rest)
        scheme = "s3" if scheme == "s3a" else scheme
        return cls(*fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}"))

    def path(self, relative_path: str) -> str:
        """Resolve a relative path against the root, rejecting absolute paths and path traversal."""
        if relative_path.startswith("/") or ".." in relative_path.split("/"):
            raise ValueError(f"{relative_path!r} leads out of {self.root}")
        return f"{self.root.rstrip('/')}/{relative_path}"

    def writable_path(self, relative_path: str) -> str:
        """Resolve a relative path and create its parent folders."""
        path = self.path(relative_path)
        self.file_system.create_dir(path.rpartition("/")[0])
        return path

    def exists(self, relative_path: str) -> bool:
        """Return whether a file or folder exists at the relative path."""
        return (
            self.file_system.get_file_info(self.path(relative_path)).type
            != fs.FileType.NotFound
        )

    def has_file(self, relative_path: str) -> bool:
        """Return whether a file exists at the relative path."""
        return self.file_system.get_file_info(self.path(relative_path)).is_file

    def children(self, relative_path: str) -> list[fs.FileInfo]:
        """List a folder's entries, or return an empty list if the folder does not exist."""
        path = self.path(relative_path)
        if self.file_system.get_file_info(path).type != fs.FileType.Directory:
            return []
        return self.file_system.get_file_info(fs.FileSelector(path))

    def move_unless_present(self, staged_path: str, destination_path: str) -> None:
        """Move a staged file or folder to its destination, unless an earlier attempt already created it."""
        if not self.exists(destination_path):
            self.file_system.move(
                self.path(staged_path), self.writable_path(destination_path)
            )

    def chunks(self, relative_path: str) -> Iterator[bytes]:
        """Yield a file's raw bytes in chunks, without decompressing them."""
        with self.file_system.open_input_stream(
            self.path(relative_path), compression=None
        ) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                yield chunk

    def write(self, relative_path: str, chunks: Iterable[bytes]) -> None:
        """Write a file atomically using a temporary file and a rename.

        The temporary name is deterministic, so a retry overwrites any partial file left by an
        interrupted attempt.
        """
        path = self.writable_path(relative_path)
        parent, _, name = path.rpartition("/")
        temp_path = f"{parent}/.{hashlib.sha256(name.encode()).hexdigest()}.copying"
        with self.file_system.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        self.file_system.move(temp_path, path)


def map_files(
    df: DataFrame,
    func: Callable[..., Iterable[dict]],
    schema: str | StructType,
    *roots: str,
) -> DataFrame:
    """Apply ``func(row, *folders)`` to each input row and return the rows it yields.

    Tasks can be retried, so ``func`` must be idempotent.
    """
    root_uris = [qualify_path(df.sparkSession, root) for root in roots]
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        folders = [Folder.open(uri) for uri in root_uris]
        inputs = (row for batch in batches for row in batch.to_pylist())
        outputs = (output for row in inputs for output in func(row, *folders))
        while batch_rows := list(islice(outputs, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def stage_files(
    df: DataFrame,
    write_func: Callable[[Iterator[pa.RecordBatch], pa.NativeFile], None],
    root: str,
    staging_path: str,
) -> DataFrame:
    """Stage one file per ``FILE_PATH_COLUMN`` value and return the moves for ``commit_staged_file``.

    Rows with the same path must be contiguous. Intended for writing many small files, where Spark's writers
    spend more time on folders, permissions and checksum files than on data, and commit files sequentially.
    Each task attempt writes to unique paths under ``staging_path``, one batch at a time.
    """
    root_uri = qualify_path(df.sparkSession, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        folder = Folder.open(root_uri)
        attempt_path = f"{staging_path}/{uuid.uuid4().hex}"
        for file_index, (path, slices) in enumerate(
            groupby(_pieces(batches), itemgetter(0))
        ):
            staged_path = f"{attempt_path}/{file_index}"
            with folder.file_system.open_output_stream(
                folder.writable_path(staged_path), None, 2**16
            ) as stream:
                write_func(map(itemgetter(1), slices), stream)
            yield {"staged": staged_path, FILE_PATH_COLUMN: path}

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves = write_files(batches)
        while batch_rows := list(islice(moves, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    return df.mapInArrow(stage_partition, f"staged string, {FILE_PATH_COLUMN} string")


def commit_staged_file(move: dict, root: Folder) -> Iterator[dict]:
    """Move a file written by ``stage_files`` to its final path, unless an earlier attempt already did."""
    root.move_unless_present(move["staged"], move[FILE_PATH_COLUMN])
    yield move


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        path_runs = pc.run_end_encode(batch[FILE_PATH_COLUMN])
        data_batch = batch.drop_columns(FILE_PATH_COLUMN)
        run_ends = path_runs.run_ends.to_pylist()
        for path, start, end in zip(
            path_runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield path, data_batch.slice(start, end - start)
