"""URL parsing helpers for query strings, paths and referrer hosts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    try_url_decode,
)

from clickweir.functions.sql_text import let_sql, literal

_MALFORMED_ESCAPE = "%(?![0-9A-Fa-f]{2})"
_REPLACEMENT_CHARACTER = "\ufffd"


def query_params_sql(querystring: str) -> str:
    """Parse a query string into one ``(name, value, occurrences)`` per decoded name, keeping the last value.

    The result is null if any percent escape is malformed or decodes to invalid UTF-8.
    """
    pair = let_sql(
        "halves",
        "split(piece, '=', 2)",
        """named_struct('name', try_url_decode(halves[0]),
                        'value', try_url_decode(coalesce(get(halves, 1), '')), 'occurrences', 1)""",
    )
    reversed_pairs = f"transform(reverse(array_remove(split({querystring}, '&'), '')), piece -> {pair})"
    deduplicated = let_sql(
        "names",
        "pairs.name",
        """if(size(array_distinct(names)) = size(names), pairs,
              transform(array_distinct(names), name -> named_struct(
                  'name', name, 'value', pairs[array_position(names, name) - 1].value,
                  'occurrences', size(names) - size(array_remove(names, name)))))""",
    )
    decoded = let_sql("pairs", reversed_pairs, deduplicated)
    return f"if({_is_decodable_sql(querystring)}, {decoded}, NULL)"


def _is_decodable_sql(querystring: str) -> str:
    # The decoder turns invalid UTF-8 into replacement characters. Mask those already in the
    # input first, so that any found after decoding indicate invalid UTF-8.
    replacement_char_pattern = literal(f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}")
    masked = f"try_url_decode(regexp_replace({querystring}, {replacement_char_pattern}, '_'))"
    return (
        f"NOT {querystring} RLIKE {literal(_MALFORMED_ESCAPE)} "
        f"AND NOT contains({masked}, {literal(_REPLACEMENT_CHARACTER)})"
    )


def unescape_path(path: Column) -> Column:
    """Percent-decode a path, preserving literal plus signs."""
    return try_url_decode(replace(path, lit("+"), lit("%2B")))


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, without user info or port; null for any other input."""
    host = regexp_extract(
        url, r"(?i)\Ahttps?://(?:[^/?#]*@)?(\[[^/?#\]]*\]|[^/?#:]*)", 1
    )
    return nullif(lower(host), lit(""))
