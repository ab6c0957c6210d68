"""Skew-resistant window functions and group aggregates.

A regular window sends all rows of a key to one task. These operators split each key into slices,
process each slice independently, and combine the results using only a row or two per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    from_json,
    get,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from clickweir.operators.projection import with_computed_once
from clickweir.sources.cluster import get_task_count

_SLICE_COLUMN = "_slice"
_MIN_SALTS = 1024
_SALTS_PER_TASK = 4
_BOUNDARIES_PER_TASK = 16
_MAX_BOUNDARIES = 8191
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Total:
    """An aggregate (sum, minimum or maximum) that can be merged from partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column | str) -> "Total":
        """Create a sum aggregate, which is null if all values are null."""
        return cls(
            value, F.sum, lambda left, right: coalesce(left + right, left, right)
        )

    @classmethod
    def count(cls) -> "Total":
        """Create a row count aggregate."""
        return cls.sum(lit(1))

    @classmethod
    def min(cls, value: Column | str) -> "Total":
        """Create a minimum aggregate that ignores nulls."""
        return cls(value, F.min, least)

    @classmethod
    def max(cls, value: Column | str) -> "Total":
        """Create a maximum aggregate that ignores nulls."""
        return cls(value, F.max, greatest)


@dataclass(frozen=True)
class SlicedOrder:
    """A window over each non-null key, sorted ascending by ``order`` and range-partitioned into slices.

    ``slice_of`` must be non-null and non-decreasing in the sort order. When ordering by a single unique
    number, slicing by ranges of that number bounds the slice size; otherwise use ``balanced``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_of: Column

    @classmethod
    def balanced(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "SlicedOrder":
        """Choose slice boundaries from a bounded sample, keeping slices even despite key or time skew.

        The sample is a mergeable sketch (the minimum-hash row in each of a fixed number of buckets), so no
        task's input grows with the table. It only affects how work is partitioned, never the result.
        """
        num_buckets = min(
            _BOUNDARIES_PER_TASK * get_task_count(df.sparkSession), _MAX_BOUNDARIES
        )
        sort_key = struct(*keys, *order)
        hashed = df.select(sort_key.alias("cut"), xxhash64(sort_key).alias("hash"))
        sample = hashed.groupBy(pmod("hash", lit(num_buckets))).agg(
            min_by("cut", "hash").alias("cut")
        )
        bounds_df = sample.select(collect_list("cut").alias("cuts"))
        (text,) = bounds_df.select(
            to_json("cuts", _MICROSECOND_TIMESTAMP_OPTIONS)
        ).first()
        bounds = sort_array(
            from_json(
                lit(text),
                bounds_df.schema["cuts"].dataType,
                _MICROSECOND_TIMESTAMP_OPTIONS,
            )
        )

        def bisect(index: Column, stride: Column) -> Column:
            return when(
                get(bounds, index + stride - 1) <= sort_key, index + stride
            ).otherwise(index)

        strides = lit([2**power for power in reversed(range(num_buckets.bit_length()))])
        return cls(keys, order, F.aggregate(strides, lit(0), bisect))

    def with_neighbours(
        self, df: DataFrame, value: Column | str, **offsets: int
    ) -> DataFrame:
        """Add a column per named offset with the lead of ``value``, or the lag if the offset is negative.

        Only rows near a slice boundary are shuffled again, to look up values in other slices of the same
        key. The sort order must not have ties.
        """
        max_offset = max(map(abs, offsets.values()))
        slice_window = self._window(_SLICE_COLUMN)
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)

        def has_neighbour(offset: int) -> Column:
            return lead(_SLICE_COLUMN, offset).over(slice_window).isNotNull()

        slice_columns = {
            "_is_inner": has_neighbour(max_offset) & has_neighbour(-max_offset)
        }
        boundary_columns = {}
        for name, offset in offsets.items():
            slice_columns[name] = lead(value, offset).over(slice_window)
            slice_columns[f"_{name}_is_near"] = has_neighbour(offset)
            cross_slice_value = lead(value, offset).over(key_window)
            boundary_columns[name] = when(col(f"_{name}_is_near"), col(name)).otherwise(
                cross_slice_value
            )
        sliced = df.withColumn(_SLICE_COLUMN, self.slice_of).withColumns(slice_columns)
        boundary_rows = sliced.filter("NOT _is_inner").withColumns(boundary_columns)
        return (
            sliced.filter("_is_inner")
            .union(boundary_rows)
            .select(*df.columns, *offsets)
        )

    def with_running(
        self,
        df: DataFrame,
        up_to_here: dict[str, Total] | None = None,
        from_here: dict[str, Total] | None = None,
    ) -> DataFrame:
        """Add forward (``up_to_here``) and reverse (``from_here``) running aggregates, including the current row."""
        totals = [(name, total, asc) for name, total in (up_to_here or {}).items()]
        totals += [(name, total, desc) for name, total in (from_here or {}).items()]
        sliced = with_computed_once(df, **{_SLICE_COLUMN: self.slice_of})
        slice_totals = sliced.groupBy(*self.keys, _SLICE_COLUMN).agg(
            *(total.aggregate(total.value).alias(name) for name, total, _ in totals)
        )
        prefix_totals, running_totals = {}, {}
        for name, total, direction in totals:
            prefix_window = Window.partitionBy(*self.keys).orderBy(
                direction(_SLICE_COLUMN)
            )
            prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
            slice_window = self._window(_SLICE_COLUMN, direction).rowsBetween(
                Window.unboundedPreceding, 0
            )
            prefix_totals[name] = total.aggregate(name).over(prefix_window)
            running_totals[name] = total.combine(
                col(name), total.aggregate(total.value).over(slice_window)
            )
        joined = sliced.join(
            slice_totals.withColumns(prefix_totals), [*self.keys, _SLICE_COLUMN]
        )
        return joined.withColumns(running_totals).drop(_SLICE_COLUMN)

    def _window(
        self, slice_column: str, direction: Callable[[str], Column] = asc
    ) -> WindowSpec:
        return Window.partitionBy(*self.keys, slice_column).orderBy(
            *map(direction, self.order)
        )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: Sequence[str], **totals: Total
) -> DataFrame:
    """Add aggregates over all rows with the same non-null keys.

    Aggregates are joined back on the keys and a salt hashed from ``salt_by``, which should vary within a key.
    """
    salted = _with_salt(df, salt_by)
    partial_totals = salted.groupBy(*keys, _SLICE_COLUMN).agg(
        *(total.aggregate(total.value).alias(name) for name, total in totals.items())
    )
    key_window = Window.partitionBy(*keys)
    group_totals = partial_totals.withColumns(
        {n: total.aggregate(n).over(key_window) for n, total in totals.items()}
    )
    return salted.join(group_totals, [*keys, _SLICE_COLUMN]).drop(_SLICE_COLUMN)


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table with few rows per key, salting hot keys by a column that varies within the key."""
    salted = _with_salt(df, [salt_by])
    salted_lookup = (
        salted.select(join_key, _SLICE_COLUMN).distinct().join(lookup, join_key)
    )
    return salted.join(salted_lookup, [join_key, _SLICE_COLUMN], how).drop(
        _SLICE_COLUMN
    )


def _with_salt(df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    """Add a salt column with enough values to spread a hot key across all tasks at any cluster size."""
    num_salts = max(_MIN_SALTS, _SALTS_PER_TASK * get_task_count(df.sparkSession))
    return df.withColumn(_SLICE_COLUMN, pmod(F.hash(*salt_by), lit(num_salts)))


def _ranked_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each distinct non-null integer per group with its rank range and the group size."""
    counts = (
        df.filter(isnotnull(value))
        .groupBy(*keys, value)
        .agg(F.count("*").alias("copies"))
    )
    log_bucket = expr(f"bigint(signum({value}) * log1p(abs(double({value}))) * 256)")
    ranked = SlicedOrder(keys, [value], log_bucket).with_running(
        counts, {"last_rank": Total.sum("copies")}, {"remaining": Total.sum("copies")}
    )
    return ranked.selectExpr(
        "*",
        "last_rank - copies + 1 AS first_rank",
        "last_rank + remaining - copies AS size",
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, output_column: str
) -> DataFrame:
    """Compute the median of an integer column per group, averaging the middle two values for even counts."""
    middle = _ranked_values(df, keys, value).filter(
        "first_rank <= size DIV 2 + 1 AND last_rank >= (size + 1) DIV 2"
    )
    return middle.groupBy(*keys).agg(avg(value).alias(output_column))


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value: str, percent: int, output_column: str
) -> DataFrame:
    """Compute the nearest-rank percentile of an integer column per group, at rank ``ceil(percent / 100 * n)``."""
    at_rank = f"({percent} * size + 99) DIV 100 BETWEEN first_rank AND last_rank"
    return (
        _ranked_values(df, keys, value)
        .filter(at_rank)
        .select(*keys, col(value).alias(output_column))
    )
