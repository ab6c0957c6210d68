"""Read and validate broker-captured Avro archives at ``namespace/hub/partition/<time>.avro``."""

from collections.abc import Iterator
from io import SEEK_CUR, BufferedReader

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count_if, expr, substring_index

from clickweir.functions.sql_text import literals
from clickweir.sources.archive import AVRO_FORMAT
from clickweir.sources.cluster import repartition_across_cores
from clickweir.sources.file_tasks import Folder, map_files
from clickweir.sources.inventory import with_path_parts
from clickweir.sources.scratch import materialize
from clickweir.sources.storage import create_empty_df, read_paths
from clickweir.sources.tables import PARTITION

_RECORD_SCHEMA = "message_offset bigint, sequence_number bigint, enqueued_time timestamp, body binary"
_RECORD_COLUMNS = ["message_offset", "sequence_number", "enqueued_time", "body"]
_DAY_FOLDER_DEPTH = 6
_AVRO_MAGIC = b"Obj\x01"
_SYNC_MARKER_BYTES = 16


def validate_avro_files(files_df: DataFrame, root: str) -> DataFrame:
    """Return each archive's ``messages`` count, or the ``problem`` that makes it unreadable.

    ``files_df`` must cover complete day folders. Spark stops decoding a file at the first corruption without
    reporting where, and treats a truncated file as a shorter valid one. The decoded count is therefore
    compared with the record count declared in the file's block headers.
    """
    file_sizes_df = repartition_across_cores(
        files_df.select("file_path", "size_bytes"), "file_path"
    )
    framing_df = materialize(
        map_files(
            file_sizes_df,
            _validate_avro_framing,
            "file_path string, problem string, messages bigint",
            root,
        )
    )
    messages_df = _scan(framing_df, root, ignoreCorruptFiles=True)
    # Avro skips pruned fields without validating them, so the count must reference every field.
    decoded_counts_df = messages_df.groupBy("file_path").agg(
        count_if(bit_count(F.hash(*_RECORD_COLUMNS)) >= 0).alias("decoded")
    )
    decode_error_sql = (
        "if(messages = coalesce(decoded, 0), NULL, 'a block cannot be decoded')"
    )
    validation_df = framing_df.join(decoded_counts_df, "file_path", "left").withColumn(
        "problem", expr(f"coalesce(problem, {decode_error_sql})")
    )
    return validation_df.selectExpr(
        "file_path", "problem", "if(problem IS NULL, messages, NULL) AS messages"
    )


def read_captured_messages(validation_df: DataFrame, root: str) -> DataFrame:
    """Read messages from the files that passed validation, with the partition and date parsed from their paths."""
    return _scan(validation_df, root, ignoreCorruptFiles=False).select(
        *PARTITION, "folder_date", *_RECORD_COLUMNS
    )


def _scan(validation_df: DataFrame, root: str, **options: bool) -> DataFrame:
    """Read archives by day folder, using path-only filters so that Spark never opens excluded files."""
    spark = validation_df.sparkSession
    day_folders = validation_df.groupBy(
        substring_index("file_path", "/", _DAY_FOLDER_DEPTH).alias("folder")
    )
    day_folders = day_folders.agg(
        expr(
            "collect_list(file_path) FILTER (WHERE coalesce(messages, 0) = 0) AS skipped"
        )
    ).collect()
    if not day_folders:
        return with_path_parts(
            create_empty_df(spark, f"{_RECORD_SCHEMA}, file_path string")
        )
    reader = (
        spark.read.format(AVRO_FORMAT)
        .schema(_RECORD_SCHEMA)
        .options(recursiveFileLookup=True, **options)
    )
    messages_df = read_paths(reader, root, (day.folder for day in day_folders))
    skipped_paths_sql = literals(
        ["", *(path for day in day_folders for path in day.skipped)]
    )
    return with_path_parts(
        messages_df.filter(f"file_path NOT IN ({skipped_paths_sql})")
    ).filter("layout = 'archive'")


def _validate_avro_framing(file: dict, root: Folder) -> Iterator[dict]:
    with BufferedReader(
        root.file_system.open_input_file(root.path(file["file_path"]))
    ) as stream:
        try:
            file["messages"] = sum(_iter_block_counts(stream, file["size_bytes"]))
        except ValueError as error:
            file["problem"] = str(error)
    yield file


def _read_header(stream: BufferedReader, file_size: int) -> bytes:
    if stream.read(len(_AVRO_MAGIC)) != _AVRO_MAGIC:
        raise ValueError("not an Avro container")
    while entry_count := _read_long(stream):
        # A negative count is followed by the total size of the block's entries in bytes.
        for _ in range(2 * entry_count if entry_count > 0 else 1):
            _skip_length_prefixed(stream, file_size)
    header_size = stream.tell() + _SYNC_MARKER_BYTES
    if header_size > file_size:
        raise ValueError("cut short")
    stream.seek(0)
    return stream.read(header_size)


def _iter_block_counts(stream: BufferedReader, file_size: int) -> Iterator[int]:
    header = _read_header(stream, file_size)
    if not all(f'"{name}"'.encode() in header for name in _RECORD_COLUMNS):
        raise ValueError("its records are not messages")
    sync_marker = header[-_SYNC_MARKER_BYTES:]
    while stream.tell() < file_size:
        yield _read_long(stream)
        _skip_length_prefixed(stream, file_size)
        if stream.read(_SYNC_MARKER_BYTES) != sync_marker:
            raise ValueError("a block lacks its end mark")


def _skip_length_prefixed(stream: BufferedReader, file_size: int) -> None:
    length = _read_long(stream)
    if not 0 <= length <= file_size - stream.tell():
        raise ValueError("cut short")
    stream.seek(length, SEEK_CUR)


def _read_long(stream: BufferedReader) -> int:
    """Read an Avro long (a zigzag-encoded varint)."""
    value = 0
    for shift in range(0, 70, 7):
        if not (byte := stream.read(1)):
            break
        value |= (byte[0] & 0x7F) << shift
        if byte[0] < 0x80:
            return (value >> 1) ^ -(value & 1)
    raise ValueError("cut short")
