"""Test file listing, replication and reading. The corrupt files are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from clickweir.plans.replication import move, get_removable_sources, replicate, verify
from clickweir.sources.extracts import read_extracts
from clickweir.sources.file_tasks import Folder
from clickweir.sources.inventory import list_files, with_path_parts
from clickweir.sources.manifests import parse_manifest_lines, read_manifests
from clickweir.sources.staged_container import StagedContainer
from tests.comparing import assert_rows
from tests.samples import read_files, utc, write_files

SELECTED_FILES = {
    "db/t/2024-01-05/_SUCCESS": b"",
    "db/t/2024-01-05/.hidden": b"x",
    "db/t/2024-01-06/deep/er/a b%20[1]:值.csv.gz": bytes(range(256)) * 9000,
}
EXCLUDED_FILES = {
    "db/t/2024-01-07/late.csv": b"1",
    "db/t/2024-02-30/impossible.csv": b"2",
    "db/t_more/2024-01-05/other.csv": b"3",
    "top": b"4",
}
MANIFEST = b" db/t , 2024-01-05,2024-01-06\r\n\r\ndb/t,soon\ndb/none\n../source\ndb/t,2024-01-06,2024-01-06,x"


@pytest.fixture
def lines(spark, tmp_path):
    folder = write_files(tmp_path / "manifests", {"list.txt": MANIFEST})
    manifests_df = read_manifests(spark, folder).withColumn("kind", lit("table"))
    return parse_manifest_lines(manifests_df, date(2024, 1, 31))


def staged(spark, files: dict[str, bytes]) -> StagedContainer:
    return StagedContainer(
        spark.createDataFrame(list(files.items()), "file_path string, content binary")
    )


def test_lists_all_files_regardless_of_name(spark, tmp_path):
    files = SELECTED_FILES | EXCLUDED_FILES
    files_df = list_files(spark, write_files(tmp_path / "a root", files))
    assert_rows(files_df, [(path, len(content)) for path, content in files.items()])
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{tmp_path}/mistyped")


def test_replication_repairs_only_selected_files(lines, tmp_path):
    source = write_files(tmp_path / "source", SELECTED_FILES | EXCLUDED_FILES)
    unselected_files = {"top": b"damaged", "only/here": b"5"}
    replica = write_files(
        tmp_path / "replica", {"db/t/2024-01-05/.hidden": b"y", **unselected_files}
    )
    result = replicate(lines, source, replica, f"{tmp_path}/first")
    assert (
        read_files(replica) == SELECTED_FILES | unselected_files
        and read_files(source) == SELECTED_FILES | EXCLUDED_FILES
    )
    assert_rows(
        result.files.select("file_path", "status"),
        [(path, "ok") for path in SELECTED_FILES],
    )
    expected_problems = [(3, "invalid"), (4, "no_files"), (5, "no_files")]
    assert_rows(result.problems.select("line_number", "problem"), expected_problems)

    mtimes = {path: Path(replica, path).stat().st_mtime_ns for path in SELECTED_FILES}
    replicate(lines, source, replica, f"{tmp_path}/second")
    assert mtimes == {
        path: Path(replica, path).stat().st_mtime_ns for path in SELECTED_FILES
    }


def test_write_is_atomic_and_retry_leaves_no_partial_file(tmp_path):
    def iter_interrupted_chunks():
        yield b"half"
        raise InterruptedError

    folder = Folder.open(f"file:{tmp_path}")
    with pytest.raises(InterruptedError):
        folder.write("a/b", iter_interrupted_chunks())
    assert "a/b" not in read_files(tmp_path)
    folder.write("a/b", [b"whole"])
    assert read_files(tmp_path) == {"a/b": b"whole"}


def test_verify_rejects_same_source_and_replica(spark, tmp_path):
    with pytest.raises(ValueError, match="both"):
        verify(spark, str(tmp_path), f"file://{tmp_path}/", f"{tmp_path}/report")


def test_move_is_idempotent(spark, lines, tmp_path):
    source = staged(spark, SELECTED_FILES | EXCLUDED_FILES)
    for attempt in range(2):
        move(lines, source, f"{tmp_path}/moved", f"{tmp_path}/report{attempt}")
        assert (
            read_files(tmp_path / "moved") == SELECTED_FILES
            and read_files(source.root) == EXCLUDED_FILES
        )


def test_removes_only_verified_files_staged_by_container(spark, tmp_path):
    source = staged(spark, {"same": b"abc", "changed": b"abc", "missing": b""})
    write_files(Path(source.root.removeprefix("file:")), {"foreign": b"abc"})
    replica = write_files(
        tmp_path / "replica", {"same": b"abc", "changed": b"abd", "foreign": b"abc"}
    )
    removable_df = get_removable_sources(
        verify(spark, source.root, replica, f"{tmp_path}/report")
    )
    assert_rows(removable_df, [("same",), ("foreign",)])
    source.remove(removable_df)
    source.remove(removable_df)
    assert set(read_files(source.root)) == {"changed", "missing", "foreign"}


def test_staging_rejects_path_traversal(spark):
    with pytest.raises(PythonException, match="leads out"):
        staged(spark, {"a/../../escape": b""})


def write_and_read_extracts(spark, folder: Path, files: dict[str, bytes]):
    root = write_files(
        folder, {f"db/t/2024-01-05/{name}": content for name, content in files.items()}
    )
    return read_extracts(with_path_parts(list_files(spark, root)), root)


@pytest.mark.parametrize("split_bytes", [17, 64, 10_000])
def test_reads_each_line_once_across_file_splits(spark, tmp_path, split_bytes):
    files = {
        "_a.csv": b"header\r\n"
        + b"".join(b"%d,,,,,\xe5\x80\xbc\r\n" % n for n in range(20))
        + b"\r\n",
        "b.json": b"\n".join(
            b'{"record_id":%d,"note":"\xe5\x80\xbc"}' % n for n in range(20, 40)
        ),
        "c d+%.csv": b"40,,,,,header\n40,,,,,\xe5\x80\xbc",
        "10:30.csv": b"\n41,,,,,\xe5\x80\xbc",
        "empty.csv": b"",
        "other.txt": b"1,,,,,",
    }
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    records_df = write_and_read_extracts(session, tmp_path, files)
    assert {row.file_path.rpartition("/")[2] for row in records_df.collect()} == set(
        list(files)[:4]
    )
    assert_rows(records_df.select("record_id", "note"), [(n, "值") for n in range(42)])


def test_record_is_valid_only_if_all_values_match_schema(spark, tmp_path):
    valid_csv = '1,"a,b",-1.5,"",2024-03-10 02:30:00," say ""hi"" \\"'
    invalid_csv = [
        "1,,,,",
        "1,,,,,,",
        ",,,,,",
        "1.0,,,,,",
        "1,,1.234,,,",
        "1,,12345678901,,,",
        " ",
        "#",
    ]
    invalid_csv += ["1,,,,2024-02-30 00:00:00,", f"{2**63},,,,,"]
    valid_json = (
        '{"note": "", "amount": 7, "status": null, "record_id": 2, "extra": []}'
    )
    invalid_json = [
        '{"record_id": "1"}',
        '{"record_id": 1, "note": 5}',
        '{"record_id": 1} x',
        "[1]",
        "{}",
    ]
    files = {
        "a.csv": "\n".join(["header", valid_csv, *invalid_csv]).encode(),
        "b.json": "\n".join([valid_json, *invalid_json]).encode(),
    }
    assert_rows(
        write_and_read_extracts(spark, tmp_path, files).drop(
            "file_path", "table_name", "extract_date"
        ),
        [
            (
                None,
                True,
                1,
                "a,b",
                Decimal("-1.50"),
                None,
                utc("2024-03-10 02:30"),
                ' say "hi" \\',
            ),
            (None, True, 2, None, Decimal("7.00"), None, None, ""),
            *((text, False, *[None] * 6) for text in invalid_csv + invalid_json),
        ],
    )
