"""Writing and replaying events must not buffer a task's entire input in memory."""

import pytest
from clickweir.plans.ingestion import write_routed_events
from tests.samples import message, table


def capture_query_plans(spark, action):
    """Run the action and return the concatenated physical plans of all queries it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    spark.range(1).collect()
    first_id = list_executions().last().executionId() + 1
    action()
    executions = (
        status_store.execution(i)
        for i in range(first_id, list_executions().last().executionId() + 1)
    )
    return "".join(
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )


def test_good_and_bad_events_are_partitioned_without_sorting(spark, tmp_path):
    routed_df = spark.range(10).selectExpr(
        "if(id < 7, struct(id), NULL) AS good", "if(id < 7, NULL, struct(id)) AS bad"
    )
    plans = capture_query_plans(
        spark, lambda: write_routed_events(routed_df, str(tmp_path))
    )
    assert "is-good" in plans and ") Sort" not in plans
    assert spark.read.parquet(f"{tmp_path}/events").count() == 7
