"""Completeness checks and change summaries for daily extracts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_diff,
    date_sub,
    expr,
    lead,
    lit,
    struct,
)

from clickweir.operators.merges import RECORD_KEY
from clickweir.sources.extracts import filter_extract_files


def missing_days(files: DataFrame, last_due_date: date) -> DataFrame:
    """Return date ranges with no non-empty extract, from each table's first one through ``last_due_date``.

    ``files`` must include the parsed path columns. Rows are deduplicated by table and day before sorting.
    """
    delivered = (
        filter_extract_files(files)
        .filter((col("size_bytes") > 0) & (col("folder_date") <= last_due_date))
        .select("table_name", "folder_date")
        .distinct()
    )
    next_date = lead("folder_date").over(
        Window.partitionBy("table_name").orderBy("folder_date")
    )
    gaps = delivered.select(
        "table_name",
        date_add("folder_date", 1).alias("first_missing"),
        coalesce(date_sub(next_date, 1), lit(last_due_date)).alias("last_missing"),
    )
    return gaps.filter("first_missing <= last_missing").withColumns(
        {
            "missing_days": date_diff("last_missing", "first_missing") + 1,
            "is_open": col("last_missing") == last_due_date,
        }
    )


def summarize_record_changes(records: DataFrame) -> DataFrame:
    """Count new, changed, unchanged and outdated records per table and extract date.

    A record's latest version for the day is compared with its latest version across all earlier days. Records
    are aggregated by day first, so each window partition holds at most one row per day.
    """
    version = struct("updated_at", "amount", "status", "note", "account_ref")
    daily = (
        records.filter("is_sound")
        .groupBy(*RECORD_KEY, "extract_date")
        .agg(F.max(version).alias("version"))
    )
    record_window = Window.partitionBy(RECORD_KEY).orderBy("extract_date")
    prior_days_window = record_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily.withColumn("known", F.max("version").over(prior_days_window))
        .groupBy("table_name", "extract_date")
        .agg(
            expr("count_if(known IS NULL) AS new_records"),
            expr("count_if(version > known) AS changed_records"),
            expr("count_if(version = known) AS unchanged_records"),
            expr("count_if(version < known) AS outdated_records"),
        )
    )
