"""Helpers for adding generated SQL expressions to a DataFrame."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from clickweir.functions.sql_text import identifier


def to_select_exprs(columns: Mapping[str, str]) -> list[str]:
    """Convert a mapping of column names to SQL expressions into ``selectExpr`` arguments."""
    return [f"{sql} AS {identifier(name)}" for name, sql in columns.items()]


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst's predicate pushdown inlines projected expressions into the filter, which would run
    parsing and validation twice. It cannot inline the output of a generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))
