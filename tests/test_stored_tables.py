"""Writes to job-managed tables are idempotent and complete."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnull, lit

from clickweir.plans.compaction import compact_by_day
from clickweir.plans.increments import merge_events, split_into_increments
from clickweir.queries.inputs import landed_events
from clickweir.sources.catalog import create_unique_database
from clickweir.sources.day_table import DayTable
from clickweir.sources.keyed_table import KeyedTable
from clickweir.sources.scratch import get_shared_folder
from clickweir.sources.storage import stored
from tests.comparing import assert_rows, collect_rows
from tests.samples import utc


def test_upserts_update_and_delete_keys_across_compactions_and_retries(spark, tmp_path):
    def make_df(*pairs):
        return spark.createDataFrame(pairs, "key string, value int")

    keyed_table = KeyedTable(
        spark, str(tmp_path), make_df().schema, ["key"], max_parts=2
    )
    keyed_table.register("keyed_rows")
    expected = {}
    changes = [
        {"a": 1, "b": 1},
        {"a": None, "c": 2},
        {"b": 3},
        {"a": 4, "c": None},
        {"d": 5},
        {"d": None},
    ]
    for version, change in enumerate(changes):
        assert keyed_table.upsert(
            make_df(*change.items()), version, deleted=isnull("value")
        )
        assert not keyed_table.upsert(make_df(("a", 99)), version)
        expected = {
            key: value
            for key, value in (expected | change).items()
            if value is not None
        }
        assert_rows(spark.newSession().table("keyed_rows"), expected.items())
    assert_rows(keyed_table.read(col("key").isin("b", "c")), [("b", 3)])
    assert (
        len({path.rpartition("/")[0] for path in keyed_table.read().inputFiles()}) <= 2
    )


def test_upsert_rejects_out_of_order_version(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), spark.range(0).schema, ["id"])
    keyed_table.upsert(spark.range(1), 2)
    with pytest.raises(ValueError, match="after a later one"):
        keyed_table.upsert(spark.range(1), 1)


def test_small_upserts_do_not_rewrite_a_large_table(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), spark.range(0).schema, ["id"], max_parts=2
    )
    keyed_table.upsert(spark.range(100_000), 0)
    for version in range(1, 5):
        keyed_table.upsert(
            spark.range(version, version + 1), version, deleted=lit(True)
        )
    assert keyed_table.read().count() == 100_000 - 4
    assert {path.split("/")[-2] for path in keyed_table.read().inputFiles()} == {
        "versions-0-0",
        "versions-1-4",
    }


def test_replace_days_preserves_other_partitions(spark, tmp_path):
    def make_df(*pairs):
        rows = [(value, date(2024, 1, day)) for value, day in pairs]
        return spark.createDataFrame(rows, "value string, local_date date")

    day_table = DayTable(spark, f"{tmp_path}/days", make_df().schema)
    table_name = f"{create_unique_database(spark, str(tmp_path))}.days"
    day_table.replace_days(make_df(("old", 1), ("old", 2), ("old", 2)))
    day_table.register(table_name)
    assert spark.table(table_name).count() == 3
    day_table.replace_days(make_df(("new", 2), ("new", 3)))
    day_table.register(table_name)
    for actual_df in (day_table.read(), spark.table(table_name)):
        assert_rows(
            actual_df, collect_rows(make_df(("old", 1), ("new", 2), ("new", 3)))
        )


def test_compaction_preserves_rows_and_respects_target_file_size(
    spark, tables, tmp_path
):
    events_df = landed_events(spark, tables)
    fragmented_df = stored(events_df.repartition(20), f"{tmp_path}/scattered")
    compacted_df = compact_by_day(fragmented_df, f"{tmp_path}/days").read()
    num_days = compacted_df.select("local_date").distinct().count()
    assert len(compacted_df.inputFiles()) == num_days
    recompacted_df = compact_by_day(
        compacted_df, f"{tmp_path}/days", target_file_bytes=8_000
    ).read()
    assert len(recompacted_df.inputFiles()) > 1.5 * num_days
    assert_rows(recompacted_df.drop("local_date"), collect_rows(events_df))


def test_merge_events_is_idempotent_and_independent_of_increment_boundaries(
    spark, tables, tmp_path
):
    events_df = landed_events(spark, tables)
    full_load_df = merge_events({0: events_df}, f"{tmp_path}/once").read()
    newest_first = dict(
        enumerate(
            reversed(
                split_into_increments(
                    events_df, "etl_tstamp", [utc("2024-01-09")]
                ).values()
            )
        )
    )
    merge_events({0: newest_first[0]}, f"{tmp_path}/stepwise")
    assert_rows(
        merge_events(newest_first, f"{tmp_path}/stepwise").read(),
        collect_rows(full_load_df),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
