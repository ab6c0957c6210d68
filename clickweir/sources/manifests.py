"""Manifests: headerless lists of the extracts and archives to replicate.

A ``table`` line is ``db/table[,start[,end]]``. An ``archive`` line is
``namespace,hub[,yyyy[,MM[,dd]]]``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from clickweir.functions.sql_text import matches_sql
from clickweir.functions.text import matches
from clickweir.functions.times import parse_date_sql
from clickweir.sources.inventory import list_files_in, with_path_parts

OPEN_END_DATE = date.max

_SOURCE_SQL = "struct(table_name, event_namespace, event_hub) AS source"
_SELECTOR_SQL = f"struct({_SOURCE_SQL}, start_date, end_date, date_pattern)"
_DAY_SQL = f"""struct({_SOURCE_SQL}, if(layout = 'extract', folder_date, NULL) AS extract_date,
                      array_join(date_fields, '/') AS archive_date)"""


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-blank lines of a manifest file or a folder of manifests.

    The columns are ``manifest`` (the file name), ``line_number`` and ``fields``. Fields are trimmed,
    and empty fields become null.
    """
    lines_df = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_name AS manifest",
        r"posexplode(split(value, '\n')) AS (place, text)",
    )
    return lines_df.filter(r"btrim(text, ' \t\r') != ''").selectExpr(
        "manifest",
        "place + 1 AS line_number",
        r"transform(split(text, ','), field -> nullif(btrim(field, ' \t\r'), '')) AS fields",
    )


def parse_manifest_lines(lines_df: DataFrame, today: date) -> DataFrame:
    """Parse manifest lines according to their ``kind`` column, apply defaults and add ``is_valid``.

    A valid table line gets ``table_name``, ``start_date`` (defaults to today) and ``end_date``.
    A valid archive line gets its hub and ``date_pattern``, with ``*`` for each missing field.
    """
    start_sql = parse_date_sql(f"coalesce(get(fields, 1), '{today}')")
    end_sql = parse_date_sql(f"coalesce(get(fields, 2), '{OPEN_END_DATE}')")
    date_field_widths = {"get(fields, 2)": 4, "get(fields, 3)": 2, "get(fields, 4)": 2}
    valid_widths_sql = " AND ".join(
        f"{matches_sql(field, '[0-9]' * width)} IS NOT FALSE"
        for field, width in date_field_widths.items()
    )
    pattern_fields_sql = ", ".join(
        f"coalesce({field}, '*')" for field in date_field_widths
    )
    validated_df = lines_df.selectExpr(
        "*",
        f"""kind = 'table' AND fields[0] IS NOT NULL
            AND {start_sql} IS NOT NULL AND {end_sql} IS NOT NULL AS is_table""",
        f"""kind = 'archive' AND fields[0] IS NOT NULL
            AND get(fields, 1) IS NOT NULL AND {valid_widths_sql} AS is_archive""",
    )
    return validated_df.selectExpr(
        *lines_df.columns,
        "is_table OR is_archive AS is_valid",
        "if(is_table, fields[0], NULL) AS table_name",
        f"if(is_table, {start_sql}, NULL) AS start_date",
        f"if(is_table, {end_sql}, NULL) AS end_date",
        "if(is_archive, fields[0], NULL) AS event_namespace",
        "if(is_archive, get(fields, 1), NULL) AS event_hub",
        f"if(is_archive, concat_ws('/', {pattern_fields_sql}), NULL) AS date_pattern",
    )


def list_manifest_source_files(lines_df: DataFrame, root: str) -> DataFrame:
    """List files with their path metadata, scanning only the tables and hubs named in the manifest lines."""
    folder = expr("coalesce(table_name, concat(event_namespace, '/', event_hub))")
    segment_pattern = r"(?!\.\.?(/|\z))[^/\x00]{1,255}"
    folders_df = lines_df.filter(
        matches(folder, f"{segment_pattern}/{segment_pattern}")
    ).select(folder)
    return with_path_parts(list_files_in(folders_df, root))


def select_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Filter files with path metadata to those matching any manifest line, returning each file once."""
    keyed_files_df = files_df.withColumn("day", expr(_DAY_SQL))
    matched_days_df = _join_days_to_selectors(
        keyed_files_df.select("day").distinct(), lines_df
    )
    return keyed_files_df.join(matched_days_df, "day", "left_semi").drop("day")


def with_selected_totals(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add the number of ``files`` and the ``total_bytes`` that each valid line selects."""
    daily_totals_df = files_df.groupBy(expr(_DAY_SQL).alias("day")).agg(
        count("*").alias("files"), F.sum("size_bytes").alias("total_bytes")
    )
    totals_df = (
        _join_days_to_selectors(daily_totals_df, lines_df)
        .groupBy("selector")
        .agg(F.sum("files").alias("files"), F.sum("total_bytes").alias("total_bytes"))
    )
    joined_df = lines_df.withColumn("selector", expr(_SELECTOR_SQL)).join(
        totals_df, "selector", "left"
    )
    return joined_df.selectExpr(
        *lines_df.columns,
        "if(is_valid, coalesce(files, 0), NULL) AS files",
        "if(is_valid, coalesce(total_bytes, 0), NULL) AS total_bytes",
    )


def _join_days_to_selectors(days_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Join each day of a table or hub to the distinct selectors that match it.

    Joining days to selectors instead of files to lines bounds the work per table by the number of
    dates, regardless of its file count or how often it is repeated in the manifests.
    """
    selectors_df = (
        lines_df.filter("is_valid")
        .selectExpr(f"{_SELECTOR_SQL} AS selector")
        .distinct()
    )
    join_condition = """day.source = selector.source AND coalesce(
        day.extract_date BETWEEN selector.start_date AND selector.end_date,
        day.archive_date LIKE replace(selector.date_pattern, '*', '%'))"""
    return days_df.join(selectors_df, expr(join_condition))
