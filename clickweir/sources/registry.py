"""Resolve schema URIs to JSON Schemas using the schema registry."""

import json
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct

from clickweir.functions.json_schema import (
    UnsupportedSchemaError,
    check_schema_supported,
)

# Maps each schema URI to its resolved JSON Schema.
Registry = Mapping[str, dict]


def _with_precedence(registry_df: DataFrame) -> DataFrame:
    """Add a ``precedence`` sort key. Each URI resolves to the entry with the lowest value.

    Repositories with a matching vendor prefix sort first, with ties broken by ascending priority, then name.
    """
    vendor_sql = "substring_index(substr(schema_uri, length('iglu:') + 1), '/', 1)"
    prefix_match_sql = (
        f"coalesce(exists(vendor_prefixes, p -> startswith({vendor_sql}, p)), false)"
    )
    return registry_df.selectExpr(
        "*",
        f"{prefix_match_sql} AS prefix_match",
        f"struct(NOT {prefix_match_sql} AS is_foreign, priority, repository) AS precedence",
    )


def resolve_schemas(registry_df: DataFrame) -> DataFrame:
    """Return one row per registered URI with the repository it resolves to."""
    preferred_repository = min_by(
        struct("repository", "priority", "prefix_match"), "precedence"
    )
    resolved_df = (
        _with_precedence(registry_df)
        .groupBy("schema_uri")
        .agg(preferred_repository.alias("winner"))
    )
    return resolved_df.select("schema_uri", "winner.*")


def load_registry(registry_df: DataFrame) -> Registry:
    """Resolve every URI in a registry table to its JSON Schema.

    Raise UnsupportedSchemaError if any schema is malformed or cannot be fully enforced.
    """
    ranked_df = _with_precedence(registry_df).select(
        "precedence", "schema_uri", "repository", "json_schema"
    )
    best_by_uri = {}
    for row in ranked_df.toLocalIterator():
        try:
            schema = json.loads(row.json_schema)
            check_schema_supported(schema)
        except ValueError as error:
            raise UnsupportedSchemaError(
                f"{row.schema_uri} in {row.repository}: {error}"
            ) from error
        if (
            row.schema_uri not in best_by_uri
            or row.precedence < best_by_uri[row.schema_uri][0]
        ):
            best_by_uri[row.schema_uri] = row.precedence, schema
    return {
        uri: best_by_uri[uri][1] for uri in sorted(best_by_uri, key=_version_sort_key)
    }


def _version_sort_key(uri: str) -> str:
    return re.sub("[0-9]+", lambda match: match[0].zfill(9), uri)
