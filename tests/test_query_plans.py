"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql import functions as F

from clickweir.analytics.navigation import get_top_paths
from clickweir.operators.enrich import validate_messages, is_good
from clickweir.operators.log_audit import filter_from_positions, sequence_gaps
from clickweir.sources.tables import PARSE_TASKS_SETTING, PARTITION, read_table
from tests.samples import message, table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_filter_on_validation_result_parses_each_json_layer_once(
    spark, tables, registry, plan_of
):
    validated_df = validate_messages(
        read_table(spark, tables, "hub_messages"), registry
    )
    plan = plan_of(validated_df.filter(is_good()).select("event_id"))
    assert plan.count("parseJson") + plan.count("from_json") == len(
        ["body", "co", "ue_pr"]
    )


def test_table_is_repartitioned_before_parsing_only_when_configured(
    spark, tables, plan_of
):
    session = spark.newSession()
    assert "Exchange" not in plan_of(
        read_table(session, tables, "hub_messages", spread=True)
    )
    session.conf.set(PARSE_TASKS_SETTING, 3)
    assert "Exchange" in plan_of(
        read_table(session, tables, "hub_messages", spread=True)
    )


def test_filter_from_positions_pushes_down_time_predicate(spark, tables, plan_of):
    log_df = read_table(spark, tables, "hub_messages")
    positions_df = log_df.groupBy(PARTITION).agg(
        F.max("sequence_number").alias("next_sequence_number")
    )
    assert "GreaterThanOrEqual(enqueued_time" in plan_of(
        filter_from_positions(log_df, positions_df)
    )


def test_top_paths_uses_at_most_five_shuffles(spark, tables, plan_of):
    assert (
        len(
            re.findall(
                r"\) Exchange",
                plan_of(get_top_paths(read_table(spark, tables, "landed_events"))),
            )
        )
        <= 5
    )


def test_sequence_gaps_prunes_body_column(spark, tables, plan_of):
    assert "body" not in plan_of(
        sequence_gaps(read_table(spark, tables, "hub_messages"))
    )
