"""Evaluate draft layouts against real events to see which values they would preserve or drop."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from clickweir.functions.conversions import text_form_sql
from clickweir.functions.sql_text import identifier, literal
from clickweir.operators.layouts import (
    InvalidLayout,
    Path,
    leaves,
    parse_layout,
    project_layout,
    wanted_columns,
)
from clickweir.plans.concurrency import map_concurrently
from clickweir.sources.scratch import materialize
from clickweir.sources.storage import create_empty_df, stored

# Leaf data types allowed in a draft layout.
DRAFT_TYPES = (
    StringType,
    BooleanType,
    IntegralType,
    DoubleType,
    DecimalType,
    DateType,
    TimestampType,
)

_REPORT_SCHEMA = (
    "layout_id bigint, path string, stored_value string, occurrences bigint"
)


def evaluate_drafts(events: DataFrame, drafts: DataFrame, output_dir: str) -> DataFrame:
    """Write flat events with each valid draft layout and count the stored values per leaf field.

    ``stored_value`` is the value read back, as a string, or null for input values that could not be converted
    to the field's type. A draft that is not a column list of ``DRAFT_TYPES`` yields one row with only its id.
    """
    spark = events.sparkSession
    parsed = {
        row.layout_id: _parse_draft(spark, row.layout)
        for row in drafts.toLocalIterator()
    }
    layouts = {layout_id: layout for layout_id, layout in parsed.items() if layout}
    projected = materialize(
        project_layout(events, wanted_columns(events.schema, layouts.values()))
    )

    def evaluate_draft(layout_id: int) -> DataFrame:
        table = stored(
            project_layout(projected, layouts[layout_id]),
            f"{output_dir}/draft_{layout_id}",
        )
        return _value_counts(projected, table).selectExpr(
            f"{layout_id}L AS layout_id", "*"
        )

    invalid_drafts = drafts.filter(~col("layout_id").isin(list(layouts))).select(
        "layout_id"
    )
    reports = reduce(
        DataFrame.union,
        map_concurrently(evaluate_draft, layouts),
        create_empty_df(spark, _REPORT_SCHEMA),
    )
    return reports.unionByName(invalid_drafts, allowMissingColumns=True)


def _parse_draft(spark: SparkSession, ddl: str | None) -> StructType | None:
    try:
        layout = parse_layout(spark, ddl or "")
    except InvalidLayout:
        return None
    return (
        layout
        if all(isinstance(leaf_type, DRAFT_TYPES) for _, leaf_type in leaves(layout))
        else None
    )


def _value_counts(events: DataFrame, table: DataFrame) -> DataFrame:
    """Count stored values per leaf field; dropped values (input minus stored) are counted under null."""
    count_exprs, value_exprs = [], []
    for path, leaf_type in leaves(table.schema):
        name = literal(".".join(segment for segment in path if segment is not None))
        count_exprs.append(
            f"struct({name}, size({_values_sql(None, events.schema, path)}))"
        )
        text = text_form_sql("value", leaf_type)
        value_exprs.append(
            f"transform({_values_sql(None, table.schema, path)}, value -> struct({name}, {text}))"
        )
    input_counts = events.selectExpr(
        f"inline(array({', '.join(count_exprs)})) AS (path, count)"
    )
    stored_values = table.selectExpr(
        f"inline(concat({', '.join(value_exprs)})) AS (path, value)"
    )
    deltas = stored_values.selectExpr(
        "path", "stack(2, value, 1, string(NULL), -1) AS (stored_value, count)"
    )
    grouped = deltas.unionByName(input_counts, allowMissingColumns=True).groupBy(
        "path", "stored_value"
    )
    return grouped.agg(F.sum("count").alias("occurrences")).filter("occurrences > 0")


def _values_sql(value: str | None, data_type: DataType, path: Path) -> str:
    """Build SQL for the array of non-null values at ``path`` within ``value``, or within the row if None."""
    if not path:
        return f"if({value} IS NULL, array(), array({value}))"
    segment, *rest = path
    if segment is None and isinstance(data_type, ArrayType):
        element_values = _values_sql("item", data_type.elementType, rest)
        return (
            f"flatten(transform(coalesce({value}, array()), item -> {element_values}))"
        )
    if isinstance(data_type, StructType) and segment in data_type.names:
        field = (
            identifier(segment) if value is None else f"{value}.{identifier(segment)}"
        )
        return _values_sql(field, data_type[segment].dataType, rest)
    return "array()" if any(path) else _values_sql(value, data_type, ())
