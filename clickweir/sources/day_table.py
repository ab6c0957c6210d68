"""A date-partitioned table that supports overwriting individual partitions."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickweir.functions.sql_text import literal
from clickweir.sources.catalog import register_table, table_identifier
from clickweir.sources.storage import (
    list_child_names,
    create_empty_df,
    qualify_path,
    write_if_absent,
)

DAY_COLUMN = "local_date"
_REVISION_PREFIX = "revision="


@dataclass
class DayTable:
    """A table stored as ``revision=<n>/local_date=<day>``, where reads use each day's latest revision.

    An overwrite is committed with a single rename, so an interruption causes no data loss or duplicates, and
    in-flight queries on older revisions can finish. ``schema`` includes ``local_date``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"

    def replace_days(self, df: DataFrame, days: Iterable[date] = ()) -> None:
        """Overwrite the day partitions present in ``df`` and truncate any others listed in ``days``."""
        revisions = list_child_names(self.spark, self.path, _REVISION_PREFIX)
        next_revision = (
            int(revisions[-1].removeprefix(_REVISION_PREFIX)) + 1 if revisions else 0
        )
        revision_path = f"{self.path}/{_REVISION_PREFIX}{next_revision:08d}"
        writer = df.write.format(self.file_format).partitionBy(DAY_COLUMN)
        if not write_if_absent(
            self.spark, writer, revision_path, [f"{DAY_COLUMN}={day}" for day in days]
        ):
            raise OSError(f"another job has written {revision_path}")

    def read(self) -> DataFrame:
        """Read the latest revision of every day partition."""
        folders = list(_list_day_folders(self.spark, self.path).values())
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.load(
            folders, self.file_format, self.schema, basePath=self.path
        ).drop("revision")

    def register(self, name: str) -> None:
        """Register the table in the catalog and point each partition at its latest revision."""
        register_table(self.spark, name, self.path, self.schema, DAY_COLUMN)
        table = table_identifier(name)
        existing_partitions = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        add_clauses = []
        for day, folder in _list_day_folders(self.spark, self.path).items():
            partition_spec = (
                f"PARTITION ({DAY_COLUMN} = {literal(day.partition('=')[2])})"
            )
            if day in existing_partitions:
                self.spark.sql(
                    f"ALTER TABLE {table} {partition_spec} SET LOCATION {literal(folder)}"
                )
            else:
                add_clauses.append(f"{partition_spec} LOCATION {literal(folder)}")
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(add_clauses)}")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder with schema merging. For a ``DayTable``, read only each day's latest revision."""
    folders = list(_list_day_folders(spark, path).values())
    if not folders:
        return spark.read.load(path, "parquet", mergeSchema=True)
    return spark.read.load(folders, "parquet", mergeSchema=True, basePath=path).drop(
        "revision"
    )


def _list_day_folders(spark: SparkSession, path: str) -> dict[str, str]:
    root = qualify_path(spark, path)
    return {
        day: f"{root}/{revision}/{day}"
        for revision in list_child_names(spark, root, _REVISION_PREFIX)
        for day in list_child_names(
            spark, f"{root}/{revision}", prefix=f"{DAY_COLUMN}="
        )
    }
