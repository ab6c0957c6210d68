"""Helpers for collecting Spark stage metrics for an action."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows read from files across all its stages."""
    scala_context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def run_marker_stage() -> int:
        spark.range(1).collect()
        scala_context.listenerBus().waitUntilEmpty()
        return (
            scala_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .head()
            .stageId()
        )

    start_stage_id = run_marker_stage()
    action()
    stage_count = run_marker_stage() - start_stage_id
    stages = (
        scala_context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .slice(1, stage_count)
    )
    return sum(
        stage.inputRecords()
        for stage in map(stages.apply, range(stages.size()))
        if stage.stageId() > start_stage_id
    )
