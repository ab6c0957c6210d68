"""Test Avro archive reads against a pure Python reference reader. The corrupt archives are synthetic."""

import hashlib
import io
import random
from datetime import date, timedelta

import pytest

from clickweir.queries import files
from clickweir.queries.definitions import with_dependency_ctes
from clickweir.sources.captured_files import validate_avro_files, read_captured_messages
from clickweir.sources.inventory import list_files
from tests.comparing import assert_rows, run_sql
from tests.samples import message, read_rows, table, utc, write_files, write_table


def read_avro(content: bytes) -> list[dict]:
    """Decode the messages in an uncompressed Avro container file. Return an empty list if it is corrupt."""
    stream = io.BytesIO(content)

    def read_bytes(size: int) -> bytes:
        if len(data := stream.read(size)) != size:
            raise EOFError
        return data

    def read_long() -> int:
        varint_bytes = [read_bytes(1)[0]]
        while varint_bytes[-1] > 127:
            varint_bytes.append(read_bytes(1)[0])
        value, is_negative = divmod(
            sum(byte % 128 * 128**i for i, byte in enumerate(varint_bytes)), 2
        )
        return -value - 1 if is_negative else value

    def read_record() -> dict:
        return {
            "message_offset": read_long(),
            "sequence_number": read_long(),
            "enqueued_time": utc("1970-01-01") + timedelta(microseconds=read_long()),
            "body": read_bytes(read_long()) if read_long() else None,
        }

    records = []
    try:
        if read_bytes(4) != b"Obj\x01":
            return []
        while metadata_count := read_long():
            for _ in range(2 * metadata_count):
                read_bytes(read_long())
        while read_bytes(16) and stream.tell() < len(content):
            record_count, _ = read_long(), read_long()
            records += [read_record() for _ in range(record_count)]
    except EOFError:
        return []
    return records


def read_archived_messages(tables: str, condition: str) -> list[dict]:
    sql = f"""-- uses: file_facts, selections
        SELECT event_namespace, event_hub, partition_id, folder_date, content FROM file_facts
        WHERE container = 'source' AND layout = 'archive' AND {condition}"""
    archives = run_sql(with_dependency_ctes(sql), tables).to_pylist()
    return [
        archive | record
        for archive in archives
        for record in read_avro(archive.pop("content"))
    ]


def test_archive_scan_reads_selected_files(spark, tables):
    expected = []
    for record in read_archived_messages(
        tables, "file_path IN (SELECT file_path FROM selections)"
    ):
        payload = record.pop("body")
        expected.append(
            (
                *record.values(),
                None if payload is None else hashlib.sha256(payload).hexdigest(),
            )
        )
    assert expected
    assert_rows(files.archive_scan(spark, tables), expected)


@pytest.fixture(scope="module")
def log(spark):
    """Create a message log with incompressible bodies in one hot partition and hub names that need escaping."""
    rng = random.Random(4)
    hot_partition_rows = [
        message(offset, rng.randbytes(rng.choice([100, 9000]))) for offset in range(200)
    ]
    edge_case_rows = [
        message(0, None, event_hub=name) for name in ("", "007", "a/b=c %20+", "_值")
    ]
    edge_case_rows.append(message(0, b"", "2024-01-29 23:59:59", partition_id=-1))
    return table(spark, "hub_messages", hot_partition_rows + edge_case_rows)


def test_decoding_detects_corrupt_block_without_checksum(spark, tables, tmp_path):
    avro_files = (
        file
        for file in read_rows(tables, "stored_files")
        if file["file_path"].endswith(".avro")
    )
    valid_avro = max(
        (file["content"] for file in avro_files),
        key=lambda content: len(read_avro(content)),
    )
    last_record_offset = valid_avro.rindex(read_avro(valid_avro)[-1]["body"]) - 15
    corrupt_avro = (
        valid_avro[:last_record_offset]
        + bytes([255] * 40)
        + valid_avro[last_record_offset + 40 :]
    )
    root = write_files(
        tmp_path,
        {
            f"n/h/0/2024/01/30/10/00/0{n}.avro": c
            for n, c in enumerate([valid_avro, corrupt_avro])
        },
    )
    validated_df = validate_avro_files(list_files(spark, root), root)
    assert_rows(
        validated_df.select("problem"), [(None,), ("a block cannot be decoded",)]
    )
    assert read_captured_messages(validated_df, root).count() == len(
        read_avro(valid_avro)
    )
