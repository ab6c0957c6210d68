"""Evaluate every configured layout against real events."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from clickweir.functions.sql_text import identifier, literal, struct_sql
from clickweir.operators.layouts import (
    nested_field_names,
    parse_layouts,
    project_layout,
    wanted_columns,
)
from clickweir.plans.concurrency import map_concurrently
from clickweir.sources.scratch import materialize
from clickweir.sources.storage import create_literal_df, create_empty_df, stored

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = """
    layout string, ordinal int, column_name string, field_names string, events bigint,
    filled bigint"""


def write_layout_tables(
    events: DataFrame, configs: DataFrame, output_folder: str
) -> DataFrame:
    """Write one table of flattened events per distinct layout and return non-null counts per column.

    Layouts that fail to parse trigger a warning and are written to ``invalid_layouts``.
    """
    spark = events.sparkSession
    layouts, parse_errors = parse_layouts(configs)
    if parse_errors:
        logger.warning(
            "%d layouts do not parse; see %s/invalid_layouts",
            len(parse_errors),
            output_folder,
        )
        errors_df = create_literal_df(
            spark, parse_errors.items(), "layout string, problem string"
        )
        errors_df.write.json(f"{output_folder}/invalid_layouts")
    if not layouts:
        return create_empty_df(spark, _REPORT_SCHEMA)
    projected_df = materialize(
        project_layout(events, wanted_columns(events.schema, layouts.values()))
    )

    def write_layout(indexed_layout: tuple[int, str]) -> DataFrame:
        index, layout = indexed_layout
        return _fill_report(
            stored(
                project_layout(projected_df, layouts[layout]),
                f"{output_folder}/layout_{index}",
            ),
            layout,
        )

    return reduce(
        DataFrame.union, map_concurrently(write_layout, enumerate(sorted(layouts)))
    )


def _fill_report(df: DataFrame, layout: str) -> DataFrame:
    column_stats = []
    for ordinal, field in enumerate(df.schema):
        nested_names = nested_field_names(field.dataType)
        stat_exprs = {
            "layout": literal(layout),
            "ordinal": str(ordinal),
            "column_name": literal(field.name),
            "field_names": (
                "string(NULL)"
                if nested_names is None
                else literal(",".join(nested_names))
            ),
            "events": "count(*)",
            "filled": f"count({identifier(field.name)})",
        }
        column_stats.append(struct_sql(stat_exprs))
    return df.selectExpr(f"array({', '.join(column_stats)}) AS columns").select(
        inline("columns")
    )
