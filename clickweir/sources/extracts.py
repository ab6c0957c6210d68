"""Read dated table extracts: CSV and JSON files at ``db/table/yyyy-MM-dd/...``."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from clickweir.functions.json_values import has_type_sql, parse_json_sql
from clickweir.functions.sql_text import (
    identifier,
    let_sql,
    literal,
    matches_sql,
    struct_sql,
)
from clickweir.functions.times import SECOND_PATTERN, parse_date_sql, parse_time_sql
from clickweir.operators.projection import with_computed_once
from clickweir.sources.cluster import repartition_across_cores
from clickweir.sources.file_tasks import Folder, map_files
from clickweir.sources.scratch import materialize, scratch_folder
from clickweir.sources.storage import create_literal_df, create_empty_df, read_paths

# File names that Spark treats as hidden or that Hadoop parses as URIs.
_UNREADABLE_NAME_PATTERN = re.compile(r"(/[_.]|:)[^/]*\Z")
_INTEGER_TYPES = ("int", "bigint")


@dataclass(frozen=True)
class RecordSchema:
    """An extract's column names and Spark types in file order, plus its required ID column."""

    columns: Mapping[str, str]
    id_column: str


ACCOUNT_RECORD_SCHEMA = RecordSchema(
    {
        "record_id": "bigint",
        "account_ref": "string",
        "amount": "decimal(12,2)",
        "status": "string",
        "updated_at": "timestamp",
        "note": "string",
    },
    id_column="record_id",
)


def filter_extract_files(files_df: DataFrame) -> DataFrame:
    """Filter a file listing with parsed path columns to CSV and JSON extracts."""
    return files_df.filter(
        "layout = 'extract' AND (endswith(file_path, '.csv') OR endswith(file_path, '.json'))"
    )


def read_extracts(
    files_df: DataFrame, root: str, schema: RecordSchema = ACCOUNT_RECORD_SCHEMA
) -> DataFrame:
    """Parse and materialize the extracts in ``files_df``, one row per record, without opening other files.

    The output has ``file_path``, ``table_name``, ``extract_date``, ``is_sound`` and the schema's columns.
    Invalid records have nulls in the schema's columns and keep the raw line in ``text``.
    """
    lines_df = _read_lines(filter_extract_files(files_df), root).selectExpr(
        "file_path",
        "substring_index(file_path, '/', 2) AS table_name",
        "cast(split_part(file_path, '/', 3) AS date) AS extract_date",
        "may_be_header",
        "monotonically_increasing_id() AS place",
        r"if(endswith(value, '\r'), string(substr(binary(value), 1, octet_length(value) - 1)), value) AS text",
    )
    records_df = materialize(parse_records(lines_df, schema))
    headers_df = (
        records_df.filter("may_be_header")
        .groupBy("file_path")
        .agg(F.min("place").alias("place"))
    )
    data_rows_df = records_df.join(
        materialize(headers_df.select("place")), "place", "left_anti"
    )
    return data_rows_df.filter("text IS DISTINCT FROM ''").drop(
        "may_be_header", "place"
    )


def _read_lines(files_df: DataFrame, root: str) -> DataFrame:
    """Read lines with Spark's text reader, first copying any files it would skip to readable names."""
    spark = files_df.sparkSession

    def read_text_files(folder: str, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(
                spark, "file_path string, value string, may_be_header boolean"
            )
        lines_df = read_paths(
            spark.read.format("text").option("lineSep", "\n"), folder, paths
        )
        is_first_csv_split_sql = (
            "_metadata.file_block_start = 0 AND endswith(file_path, '.csv')"
        )
        return lines_df.selectExpr(
            "file_path", "value", f"{is_first_csv_split_sql} AS may_be_header"
        )

    paths = [row.file_path for row in files_df.select("file_path").collect()]
    lines_df = read_text_files(
        root, [path for path in paths if not _UNREADABLE_NAME_PATTERN.search(path)]
    )
    copy_paths = {
        path: _readable_copy_path(path)
        for path in paths
        if _UNREADABLE_NAME_PATTERN.search(path)
    }
    if not copy_paths:
        return lines_df
    scratch = scratch_folder(spark, "extracts")
    copy_tasks_df = repartition_across_cores(
        create_literal_df(spark, copy_paths.items(), "file_path string, copy string"),
        "file_path",
    )
    map_files(
        copy_tasks_df, _copy_to_scratch, copy_tasks_df.schema, root, scratch
    ).count()
    file_name_sql = "substring_index(file_path, '/', -1)"
    original_path_sql = f"left(file_path, length(file_path) - length({file_name_sql})) || url_decode(substr({file_name_sql}, 2))"
    return lines_df.union(
        read_text_files(scratch, list(copy_paths.values())).withColumn(
            "file_path", expr(original_path_sql)
        )
    )


def _readable_copy_path(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/x{quote(name)}"


def _copy_to_scratch(order: dict, root: Folder, scratch: Folder) -> Iterator[dict]:
    scratch.write(order["copy"], root.chunks(order["file_path"]))
    yield order


def parse_records(lines_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Parse each line's ``text`` into typed columns, as CSV or JSON depending on the ``file_path`` extension.

    A record is valid (``is_sound``) if it has the expected number of CSV fields or is a JSON object, has an
    ID, and every non-null value conforms to its column's type.
    """
    fields_sql = f"""CASE WHEN NOT is_valid_utf8(text) THEN NULL
                     WHEN endswith(file_path, '.csv') THEN {_csv_fields_sql(schema)}
                     ELSE {_json_fields_sql(schema)} END"""
    cast_exprs = {
        name: _cast_sql(f"cells[{index}]", data_type)
        for index, (name, data_type) in enumerate(schema.columns.items())
    }
    checks = [f"record.{identifier(schema.id_column)} IS NOT NULL"] + [
        f"(cells[{index}] IS NULL OR record.{identifier(name)} IS NOT NULL)"
        for index, name in enumerate(schema.columns)
    ]
    parsed_df = with_computed_once(lines_df, cells=expr(fields_sql))
    parsed_df = with_computed_once(parsed_df, record=expr(struct_sql(cast_exprs)))
    return parsed_df.selectExpr("*", f"{' AND '.join(checks)} AS is_sound").selectExpr(
        *(name for name in lines_df.columns if name != "text"),
        "if(is_sound, NULL, make_valid_utf8(text)) AS text",
        "is_sound",
        *(
            f"if(is_sound, record.{name}, NULL) AS {name}"
            for name in map(identifier, cast_exprs)
        ),
    )


def _csv_fields_sql(schema: RecordSchema) -> str:
    """Build SQL that parses a CSV line into a string array.

    Empty fields become null. The result is null if the field count does not match the schema.
    """
    names = [f"c{index}" for index in range(len(schema.columns))]
    schema_ddl = ", ".join(f"{name} string" for name in [*names, "unfit"])
    options_sql = """map('escape', '"', 'columnNameOfCorruptRecord', 'unfit')"""
    fields_sql = ", ".join(f"nullif(csv.{name}, '')" for name in names)
    parsed_sql = f"from_csv(text, {literal(schema_ddl)}, {options_sql})"
    return let_sql(
        "csv", parsed_sql, f"if(csv.unfit IS NULL, array({fields_sql}), NULL)"
    )


def _json_fields_sql(schema: RecordSchema) -> str:
    """Build SQL that parses a JSON line into a string array.

    The result is null if the line is not a JSON object or a value has the wrong JSON type.
    """
    field_types = {
        f"json.{identifier(name)}": data_type
        for name, data_type in schema.columns.items()
    }
    type_checks_sql = " AND ".join(
        f"({field} IS NULL OR is_variant_null({field}) OR {has_type_sql(field, _json_type(data_type))})"
        for field, data_type in field_types.items()
    )
    fields_sql = ", ".join(f"try_cast({field} AS string)" for field in field_types)
    fields_ddl = ", ".join(f"{identifier(name)}: variant" for name in schema.columns)
    parsed_sql = parse_json_sql("text", f"struct<{fields_ddl}>")
    return let_sql(
        "json",
        parsed_sql,
        f"if(json IS NOT NULL AND {type_checks_sql}, array({fields_sql}), NULL)",
    )


def _json_type(data_type: str) -> str:
    if data_type in _INTEGER_TYPES:
        return "integer"
    if data_type.startswith(("decimal", "double")):
        return "number"
    return "boolean" if data_type == "boolean" else "string"


def _cast_sql(field_sql: str, data_type: str) -> str:
    """Build SQL that casts a field to ``data_type``, yielding null if the cast is invalid or lossy."""
    if data_type == "timestamp":
        return parse_time_sql(field_sql, SECOND_PATTERN)
    if data_type == "date":
        return parse_date_sql(field_sql)
    value_sql = f"try_cast({field_sql} AS {data_type})"
    if data_type in _INTEGER_TYPES:
        return f"if({matches_sql(field_sql, '[+-]?[0-9]+')}, {value_sql}, NULL)"
    if data_type.startswith("decimal"):
        return f"if({value_sql} = try_cast({field_sql} AS double), {value_sql}, NULL)"
    return value_sql
