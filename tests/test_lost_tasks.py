"""File operations tolerate tasks that fail after applying their side effects."""

from datetime import date

import pytest
from clickweir.plans import replication
from clickweir.sources import staged_container
from clickweir.sources.manifests import parse_manifest_lines
from tests.samples import config, read_files, table


def test_move_transfers_all_files_and_empties_source(spark, tmp_path):
    files = {f"db/t/2024-01-05/{i}.csv": b"x" * i for i in range(20)}
    files_df = spark.createDataFrame(
        list(files.items()), "file_path string, content binary"
    )
    source = staged_container.StagedContainer(files_df)
    raw_df = spark.sql(
        "SELECT 'list' AS manifest, 1 AS line_number, 'table' AS kind, array('db/t') AS fields"
    )
    manifest_df = parse_manifest_lines(raw_df, date(2024, 1, 1))
    replication.move(manifest_df, source, f"{tmp_path}/moved", f"{tmp_path}/report")
    assert read_files(tmp_path / "moved") == files and read_files(source.root) == {}
