"""An event table paired with a dead-letter table for rejected events."""

from pyspark.sql import DataFrame

from clickweir.sources.batch_table import BatchTable
from clickweir.sources.cluster import tuned
from clickweir.sources.scratch import scratch_folder
from clickweir.sources.storage import make_folder, staging_area

# Holds dead-letter records while a batch is staged. Always null in the event table's files.
DEAD_LETTER_COLUMN = "_dead_letter"
# A task sorts all its rows by route before writing unless this limit exceeds the number of routes.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class EventStore:
    """Stores valid events as Parquet and rejected events as JSON Lines.

    ``routed_df`` is any batch or streaming DataFrame of routed events; only its schema is used.
    """

    def __init__(
        self, routed_df: DataFrame, events_path: str, dead_letters_path: str
    ) -> None:
        spark = routed_df.sparkSession
        schema = routed_df.schema
        self.events = BatchTable(spark, events_path, schema["good"].dataType)
        self.dead_letters = BatchTable(
            spark, dead_letters_path, schema["bad"].dataType, "json"
        )

    @classmethod
    def in_folder(cls, routed_df: DataFrame, folder: str) -> "EventStore":
        """Create a store with both tables under ``folder``."""
        return cls(routed_df, f"{folder}/events", f"{folder}/dead_letters")

    def append(self, routed_df: DataFrame, batch_id: str) -> None:
        """Append events and dead letters in a single pass over the input, without caching on the executors.

        All rows are staged in one write, partitioned by route. The valid partition is then committed with a
        rename. If the job fails between the two commits, retrying the batch adds only the missing output.
        """
        if self.events.has_batch(batch_id) and self.dead_letters.has_batch(batch_id):
            self.events.announce(batch_id)
            return
        spark = routed_df.sparkSession
        staging_df = routed_df.selectExpr(
            "good.*",
            f"to_json(bad) AS {DEAD_LETTER_COLUMN}",
            "bad IS NULL AS `is-good`",
        )
        with staging_area(spark, self.events.path) as staging_name:
            staging_path = f"{self.events.path}/{staging_name}"
            with tuned(spark, _OPEN_FILES_SETTING, 3):
                staging_df.write.parquet(staging_path, partitionBy="is-good")
            good_path = f"{staging_path}/is-good=true"
            bad_path = f"{staging_path}/is-good=false"
            for partition_path in (good_path, bad_path):
                make_folder(spark, partition_path)
            self.dead_letters.append_encoded(
                spark.read.schema(f"{DEAD_LETTER_COLUMN} string").parquet(bad_path),
                batch_id,
            )
            self.events.adopt(good_path, batch_id)


def materialize_by_route(routed_df: DataFrame) -> DataFrame:
    """Materialize events in a scratch table partitioned by route, so reading one route prunes the other."""
    spark = routed_df.sparkSession
    folder = scratch_folder(spark, "routed")
    labeled_df = routed_df.selectExpr(
        "good", "bad", "if(bad IS NULL, 'good', 'bad') AS side"
    )
    with tuned(spark, _OPEN_FILES_SETTING, 3):
        labeled_df.write.parquet(folder, partitionBy="side")
    materialized_df = spark.read.schema(labeled_df.schema).parquet(folder)
    good_df, bad_df = (
        materialized_df.filter(materialized_df.side == route).select(route)
        for route in ("good", "bad")
    )
    return good_df.unionByName(bad_df, allowMissingColumns=True)
