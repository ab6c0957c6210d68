"""Compact the small files produced by streaming appends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, expr

from clickweir.functions.times import local_date
from clickweir.sources.day_table import DAY_COLUMN, DayTable
from clickweir.sources.scratch import materialize


def compact_by_day(
    events: DataFrame, path: str, target_file_bytes: int = 256 * 2**20
) -> DayTable:
    """Compact a scan of Parquet files into a table partitioned by local date.

    Each partition's file count is based on its share of the input bytes, with one task per file.
    Rows are hashed by source file and row index, so even identical rows are distributed evenly. The
    input is not modified, and the target partitions for its dates are overwritten atomically.
    """
    events_with_metadata = events.select(
        *(name for name in events.columns if name != DAY_COLUMN),
        local_date("collector_tstamp").alias(DAY_COLUMN),
        col("_metadata").alias("stored"),
    )
    estimated_bytes = (
        "file_size * count / sum(count) OVER (PARTITION BY file_path) AS bytes"
    )
    files_per_day = materialize(
        events_with_metadata.groupBy(DAY_COLUMN, "stored.file_path", "stored.file_size")
        .count()
        .selectExpr(DAY_COLUMN, estimated_bytes)
        .groupBy(DAY_COLUMN)
        .agg(ceil(F.sum("bytes") / target_file_bytes).alias("files"))
        .selectExpr(
            "*", f"sum(files) OVER (ORDER BY {DAY_COLUMN}) - files AS first_file"
        )
    )
    num_files = files_per_day.select(F.sum("files")).first()[0] or 1
    file_number = expr(
        "int(first_file + pmod(xxhash64(stored.file_path, stored.row_index), files))"
    )
    repartitioned = (
        events_with_metadata.join(files_per_day, DAY_COLUMN)
        .withColumn("file_number", file_number)
        .drop("stored")
        .repartitionById(num_files, "file_number")
        .select(events_with_metadata.drop("stored").columns)
    )
    table = DayTable(events.sparkSession, path, repartitioned.schema)
    table.replace_days(repartitioned)
    return table


def compute_daily_totals(events: DataFrame) -> DataFrame:
    """Compute control totals per date partition, which must match before and after compaction."""
    return events.groupBy(DAY_COLUMN).agg(
        count("*").alias("events"),
        count_distinct("event_id").alias("event_ids"),
        expr("sum(coalesce(array_size(mobile_context), 0)) AS mobile_contexts"),
        F.min("collector_tstamp").alias("first_collected"),
        F.max("collector_tstamp").alias("last_collected"),
    )
