"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkContext

Item = TypeVar("Item")
Result = TypeVar("Result")

# Local properties that worker threads inherit, for job cancellation, descriptions and scheduling.
_INHERITED_PROPERTIES = (
    "spark.jobGroup.id",
    "spark.job.description",
    "spark.job.interruptOnCancel",
    "spark.job.tags",
    "spark.scheduler.pool",
)


def map_concurrently(
    action: Callable[[Item], Result], items: Iterable[Item], workers: int = 8
) -> list[Result]:
    """Run a Spark action per item in a thread pool, so straggler tasks do not leave the cluster idle.

    All actions run to completion before the first failure, if any, is raised.
    """
    sc = SparkContext.getOrCreate()
    local_properties = {
        name: sc.getLocalProperty(name) for name in _INHERITED_PROPERTIES
    }

    def run_action(item: Item) -> Result:
        for name, value in local_properties.items():
            sc.setLocalProperty(name, value)
        return action(item)

    with ThreadPoolExecutor(max(workers, 1)) as pool:
        futures = [pool.submit(run_action, item) for item in items]
    return [future.result() for future in futures]
