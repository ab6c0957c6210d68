"""Versioned Parquet tables in which each version writes only its own changes."""

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from clickweir.functions.schema_types import type_sql
from clickweir.functions.sql_text import identifier
from clickweir.sources.catalog import table_identifier
from clickweir.sources.storage import (
    list_child_names,
    escape_glob,
    exists,
    count_files_and_bytes,
    create_empty_df,
    qualify_path,
    write_if_absent,
)

_VERSION, _DELETED = "_version", "_deleted"
_PREFIX = "versions-"


class _VersionRange(NamedTuple):
    """An inclusive version range that names a segment: the folder holding those versions' rows."""

    first: int
    last: int

    def __str__(self) -> str:
        return f"{_PREFIX}{self.first}-{self.last}"


@dataclass
class VersionedRows:
    """An append-only, single-writer table whose versions increase from 0, like streaming batch ids.

    Writing an existing version is a no-op, so retries are idempotent. Small segments are compacted
    so that readers open at most ``max_parts`` folders.
    """

    spark: SparkSession
    path: str
    schema: StructType
    max_parts: int = field(default=32, kw_only=True)
    _written: list[_VersionRange] | None = field(default=None, init=False)

    def add(self, df: DataFrame, version: int, deleted: Column | None = None) -> bool:
        """Write the rows as the given version. Return False if that version already exists."""
        segment = _VersionRange(version, version)
        if any(s.last > version for s in self._parts()) and not exists(
            self.spark, f"{self.path}/{segment}"
        ):
            raise ValueError(
                f"version {version} of {self.path} comes after a later one"
            )
        is_new = self._store(self._marked(df, version, deleted), segment)
        self._combine_newest_parts()
        return is_new

    def version(self, version: int) -> DataFrame:
        """Return the rows written in the given version."""
        return self._scan([_VersionRange(version, version)]).select(self.schema.names)

    def before(self, version: int) -> DataFrame:
        """Return the rows of all versions before the given one."""
        return (
            self._scan(self._parts())
            .filter(col(_VERSION) < version)
            .select(self.schema.names)
        )

    def _marked(
        self, df: DataFrame, version: int, deleted: Column | None = None
    ) -> DataFrame:
        is_deleted = lit(False) if deleted is None else deleted
        metadata_columns = [
            lit(version).cast("bigint").alias(_VERSION),
            is_deleted.alias(_DELETED),
        ]
        return df.select(*self.schema.names, *metadata_columns)

    def _store(self, df: DataFrame, segment: _VersionRange) -> bool:
        is_new = write_if_absent(self.spark, df.write, f"{self.path}/{segment}")
        self._written = _maximal_ranges([*self._parts(), segment])
        return is_new

    def _combine_newest_parts(self) -> None:
        """Compact the newest segments when there are more than ``max_parts``.

        To limit rewrites, compaction starts at the first segment that is no larger than all later
        ones combined, falling back to the last two segments.
        """
        segments = self._parts()
        if len(segments) > self.max_parts:
            sizes = [
                count_files_and_bytes(self.spark, f"{self.path}/{segment}")[1]
                for segment in segments
            ]
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(segments) - 2,
            )
            self._store(
                self._reduced(segments[start:]),
                _VersionRange(segments[start].first, segments[-1].last),
            )

    def _parts(self) -> list[_VersionRange]:
        """Return the active segments, oldest first. The listing is cached after the first write."""
        if self._written is not None:
            return self._written
        names = list_child_names(self.spark, self.path, _PREFIX)
        return _maximal_ranges(
            [
                _VersionRange(*map(int, name.removeprefix(_PREFIX).split("-")))
                for name in names
            ]
        )

    def _reduced(self, segments: list[_VersionRange]) -> DataFrame:
        return self._scan(segments)

    def _scan(self, segments: list[_VersionRange]) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add(_VERSION, "long").add(_DELETED, "boolean")
        )
        paths = [f"{self.path}/{segment}" for segment in segments]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if segments
            else create_empty_df(self.spark, schema)
        )


@dataclass
class KeyedTable(VersionedRows):
    """A merge-on-read table with one current row per non-null key. Writes never look up existing keys.

    Reads return the latest row for each key or, if ``combine`` is set, the aggregate of all its rows.
    ``combine`` must reduce rows of the table's schema to one per key, and be associative and commutative.
    """

    key: list[str]
    combine: Callable[[DataFrame], DataFrame] | None = None
    _view: tuple[str, str] | None = field(default=None, init=False)

    def upsert(
        self, df: DataFrame, version: int, deleted: Column | None = None
    ) -> bool:
        """Upsert rows with unique keys. Rows matching ``deleted`` are tombstones that delete their key.

        Return False if the version already exists.
        """
        return self.add(df, version, deleted)

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the entire contents of the table with the given rows."""
        self._store(self._marked(df, version), _VersionRange(0, version))

    def merge(self, df: DataFrame, version: int) -> None:
        """Pre-aggregate and write rows, to be combined on read with other rows that share their key."""
        self.add(self.combine(df), version)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the current rows, pushing ``predicate`` down to skip files.

        Once ``predicate`` matches a row, it must also match all later rows with the same key.
        """
        current_df = self._reduced(self._parts(), predicate)
        return current_df.filter(~col(_DELETED)).select(self.schema.names)

    def register(self, view_name: str, precedence: str = f"{_VERSION} DESC") -> None:
        """Maintain a persistent catalog view of each key's first row in the SQL sort order ``precedence``."""
        self._view = view_name, precedence
        columns = ", ".join(map(identifier, self.schema.names))
        if segments := self._parts():
            path_glob = f"{escape_glob(qualify_path(self.spark, self.path))}/{{{','.join(map(str, segments))}}}"
            rank_sql = f"row_number() OVER (PARTITION BY {', '.join(map(identifier, self.key))} ORDER BY {precedence})"
            ranked_query = (
                f"SELECT *, {rank_sql} AS _rank FROM parquet.{identifier(path_glob)}"
            )
            query = f"SELECT {columns} FROM ({ranked_query}) WHERE _rank = 1 AND NOT {_DELETED}"
        else:
            nulls_sql = ", ".join(
                f"cast(NULL AS {type_sql(f.dataType)}) AS {identifier(f.name)}"
                for f in self.schema
            )
            query = f"SELECT {nulls_sql} WHERE false"
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {table_identifier(view_name)} AS {query}"
        )
        self.spark.sql(f"ALTER VIEW {table_identifier(view_name)} AS {query}")

    def _store(self, df: DataFrame, segment: _VersionRange) -> bool:
        is_new = super()._store(df, segment)
        if self._view:
            self.register(*self._view)
        return is_new

    def _reduced(
        self, segments: list[_VersionRange], predicate: Column | None = None
    ) -> DataFrame:
        """Merge segments into one row per key.

        The oldest segment is usually by far the largest, so it is only filtered, not deduplicated.
        """
        row_filter = lit(True) if predicate is None else predicate
        base_df, changes_df = (
            self._scan(subset).filter(row_filter)
            for subset in (segments[:1], segments[1:])
        )
        if len(segments) <= 1:
            return base_df
        changed_keys_df = changes_df.select(self.key)
        if self.combine:
            versions_df = base_df.join(
                changed_keys_df, self.key, "left_semi"
            ).unionByName(changes_df)
            merged_df = self._marked(
                self.combine(versions_df.select(self.schema.names)), segments[-1].last
            )
        else:
            version_rank = row_number().over(
                Window.partitionBy(self.key).orderBy(desc(_VERSION))
            )
            merged_df = (
                changes_df.withColumn("_age", version_rank)
                .filter("_age = 1")
                .drop("_age")
            )
        return base_df.join(changed_keys_df, self.key, "left_anti").unionByName(
            merged_df
        )


def _maximal_ranges(segments: list[_VersionRange]) -> list[_VersionRange]:
    """Return the version ranges that are not contained in a wider range, oldest first."""
    active_segments = []
    for segment in sorted(segments, key=lambda segment: (segment.first, -segment.last)):
        if not active_segments or segment.last > active_segments[-1].last:
            active_segments.append(segment)
    return active_segments
