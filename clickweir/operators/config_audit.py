"""Detect configuration errors that cause loads to fail, never start, or silently miss data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr, lit, struct

from clickweir.operators.bookkeeping import (
    CONNECTION,
    CONNECTION_DETAILS,
    SECRET_NAME,
    ControlTables,
)
from clickweir.operators.hot_keys import Total, with_group_totals
from clickweir.operators.log_audit import body_bytes
from clickweir.sources.tables import HUB_KEY

# Maps each problem to the SQL condition that detects it in a config.
_VIOLATION_CONDITIONS = {
    "unknown_flag": "(active_flag IN ('y', 'n')) IS NOT TRUE",
    "unknown_mode": "(run_mode IN ('batch', 'stream')) IS NOT TRUE",
    "no_window": "run_mode = 'batch' AND run_frequency IS DISTINCT FROM 'daily'",
    "no_connection": "variants IS NULL",
    "conflicting_connections": "variants > 1",
    "no_target": "target = ''",
    "shared_target": "target != '' AND writers > 1",
    "no_layout": "coalesce(event_struct_layout, '') = ''",
}


def find_config_problems(control: ControlTables) -> DataFrame:
    """Return one row per config and detected ``problem``."""
    variant_count = count_distinct(struct(*CONNECTION_DETAILS, *SECRET_NAME))
    connection_variants = (
        control.named_connections()
        .groupBy(CONNECTION)
        .agg(variant_count.alias("variants"))
    )
    configs_with_target = control.configs.withColumn(
        "target", coalesce("target_table_name", lit(""))
    )
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in _VIOLATION_CONDITIONS.items()
    )
    return (
        with_group_totals(
            configs_with_target, ["target"], ["config_id"], writers=Total.count()
        )
        .join(connection_variants, CONNECTION, "left")
        .selectExpr(
            "config_id",
            "environment_name",
            f"explode(array_compact(array({checks_sql}))) AS problem",
        )
    )


def compute_hub_coverage(control: ControlTables, messages: DataFrame) -> DataFrame:
    """Return each hub's traffic and the number of active configs that read it.

    ``state`` is ``unread`` if the hub has messages but no active config, ``silent`` if it has an active
    config but no messages, and ``covered`` otherwise.
    """
    active_configs = control.configs.filter(
        "active_flag = 'y' AND run_mode IN ('batch', 'stream')"
    )
    config_counts = (
        control.config_hubs()
        .dropna()
        .join(active_configs, "config_id", "left_semi")
        .groupBy(HUB_KEY)
        .agg(count("*").alias("active_configs"))
    )
    traffic = messages.groupBy(HUB_KEY).agg(
        count("*").alias("messages"), F.sum(body_bytes()).alias("body_bytes")
    )
    state_sql = "CASE 0 WHEN active_configs THEN 'unread' WHEN messages THEN 'silent' ELSE 'covered' END"
    return (
        traffic.join(config_counts, HUB_KEY, "full")
        .fillna(0)
        .withColumn("state", expr(state_sql))
    )
