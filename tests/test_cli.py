"""End-to-end tests for the CLI commands."""

import pytest

from clickweir.cli import main
from clickweir.sources.catalog import create_unique_database
from tests.comparing import assert_rows, collect_rows
from tests.samples import (
    CONNECTION,
    LOG,
    body,
    config,
    entity,
    event,
    message,
    read_files,
    read_rows,
    write_files,
    write_table,
)


def run(command: str, **options) -> int:
    return main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture
def folder(spark, tables, tmp_path):
    write_table(tmp_path, "connection_configs", [CONNECTION])
    write_table(
        tmp_path, "load_configs", [config(1), config(2, group_id=0, run_mode="stream")]
    )
    write_table(tmp_path, "schema_registry", read_rows(tables, "schema_registry"))
    write_table(tmp_path, "hub_messages", LOG)
    return tmp_path


def test_capture_then_load(spark, folder):
    log_option = f"path={folder}/hub_messages.parquet/0.parquet"
    database = create_unique_database(spark, str(folder))
    common_options = {
        "tables": folder,
        "warehouse": folder / "warehouse",
        "environment": "PROD",
        "database": database,
    }
    load_options = {
        **common_options,
        "archive": folder / "archive",
        "now": "2024-01-31T09:00",
    }
    assert (
        run(
            "capture",
            archive=folder / "archive",
            folder=folder / "capture",
            log_option=log_option,
        )
        == 0
    )
    assert run("daily-load", group=1, **load_options) == 0
    assert (
        run("backfill", namespace="ns", hub="hub", start="2024-02-30", **load_options)
        == 1
    )
    assert (
        run("stream", group=0, config_id=2, log_option=log_option, **common_options)
        == 0
    )
    assert run("stop", warehouse=folder / "warehouse", config_id=2) == 1
    assert spark.newSession().table(f"{database}.target_1").count() == 2
    assert spark.table(f"{database}.target_2").count() == 4
    with pytest.raises(SystemExit, match="2"):
        run("daily-load", group=99, **load_options)


def test_ingest_replay_and_compact(spark, folder):
    uri = "com.shop/cart/jsonschema/1-0-0"
    write_table(
        folder, "hub_messages", [message(9, body(event("waits", [entity(uri)])))]
    )
    database = create_unique_database(spark, str(folder))
    job_options = {"tables": folder, "folder": folder / "job"}
    log_option = f"path={folder}/hub_messages.parquet"
    assert (
        run("ingest", name=f"{database}.live", log_option=log_option, **job_options)
        == 0
    )
    assert spark.table(f"{database}.live").count() == 5
    registry_entry = {
        "repository": "new",
        "priority": 0,
        "vendor_prefixes": [],
        "json_schema": "{}",
    }
    write_table(
        folder, "schema_registry", [{"schema_uri": f"iglu:{uri}", **registry_entry}]
    )
    assert (
        run(
            "replay",
            name=f"{database}.live",
            output=folder / "still_dead",
            **job_options,
        )
        == 0
    )
    live_df = spark.newSession().table(f"{database}.live")
    assert live_df.filter("contexts_com_shop_cart_1 IS NOT NULL").count() == 1
    assert (
        run(
            "compact",
            source=folder / "job/events",
            output=folder / "days",
            name=f"{database}.days",
        )
        == 0
    )
    assert spark.table(f"{database}.days").count() == 6


def test_replicate_then_verify(spark, tmp_path):
    files = {"db/t/2024-01-05/a.csv": b"1", "db/t/2024-01-06/b.csv": b"2"}
    container_options = {
        "source": write_files(tmp_path / "source", files),
        "replica": tmp_path / "replica",
    }
    (tmp_path / "list.txt").write_text("db/t")
    manifest_options = {
        "manifests": tmp_path / "list.txt",
        "kind": "table",
        "now": "2024-01-05T16:00Z",
    }
    assert (
        run(
            "replicate",
            output=tmp_path / "copied",
            **manifest_options,
            **container_options,
        )
        == 0
    )
    assert read_files(tmp_path / "replica") == {"db/t/2024-01-06/b.csv": b"2"}
    assert run("verify", output=tmp_path / "verified", **container_options) == 1


def test_reprocessing_one_day_is_idempotent(spark, tables, tmp_path):
    files = read_rows(tables, "stored_files")
    source_files = {
        file["file_path"]: file["content"]
        for file in files
        if file["container"] == "source"
    }
    job_options = {
        "tables": tables,
        "source": write_files(tmp_path / "source", source_files),
        "output": tmp_path / "out",
    }
    run("reprocess", **job_options)
    original_df = spark.read.parquet(f"{tmp_path}/out/events").drop(
        "revision", "etl_tstamp"
    )
    day = original_df.first().local_date
    run("reprocess", day=day, **job_options)
    reprocessed_df = (
        spark.read.parquet(f"{tmp_path}/out/events")
        .filter("revision = 1")
        .select(original_df.columns)
    )
    assert_rows(
        reprocessed_df, collect_rows(original_df.filter(original_df.local_date == day))
    )
    table_name = f"{create_unique_database(spark, str(tmp_path))}.days"
    assert (
        run(
            "compact",
            source=tmp_path / "out/events",
            output=tmp_path / "days",
            name=table_name,
        )
        == 0
    )
    assert spark.table(table_name).count() == original_df.count()


def test_query_runs_builtin_job(spark, folder):
    assert (
        run(
            "query",
            job="partition_offset_summary",
            tables=folder,
            output=folder / "result",
        )
        == 0
    )
    assert spark.read.parquet(f"{folder}/result").count() == 2
