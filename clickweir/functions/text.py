"""Expression helpers for strings and sort keys."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    expr,
    sort_array,
    translate,
)

from clickweir.functions.sql_text import identifier, let_sql


def non_blank(col_name: str) -> Column:
    """Return the column with empty strings replaced by null."""
    return expr(f"nullif({identifier(col_name)}, '')")


def is_non_blank(col_name: str) -> Column:
    """Check whether the column is neither null nor empty."""
    return expr(f"{identifier(col_name)} IS NOT NULL AND {identifier(col_name)} != ''")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Unlike ``lower``, this avoids loading Unicode case tables, which takes seconds per JVM."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def join_sorted_distinct(values: Column | str) -> Column:
    """Deduplicate and sort an array of strings, then join them with commas."""
    return array_join(sort_array(array_distinct(values)), ",")


def nulls_last(*col_names: str) -> Column:
    """Build a composite sort key that orders nulls last in each column."""
    sort_keys = ", ".join(
        f"isnull({identifier(name)}), {identifier(name)}" for name in col_names
    )
    return expr(f"struct({sort_keys})")


def plain_decimal(col_name: str) -> Column:
    """Format a double column with ``plain_decimal_sql``."""
    return expr(plain_decimal_sql(identifier(col_name)))


def plain_decimal_sql(value: str) -> str:
    """Format a double as its shortest round-trip decimal string without an exponent; null if not finite.

    The JVM formats typical values correctly. For the rest it uses scientific notation and sometimes emits an
    extra digit, so those are formatted by trying each precision in turn.
    """
    text = f"cast({value} AS string)"
    unsigned = let_sql(
        "size", f"abs({value})", _format_digits_sql(_shortest_digits_sql("size"))
    )
    return f"""CASE WHEN NOT coalesce(abs({value}) < double('inf'), false) THEN NULL
                    WHEN length({text}) <= 16 AND NOT contains({text}, 'E') THEN {text}
                    ELSE if({value} < 0, '-', '') || {unsigned} END"""


def _digits_sql(value: str) -> str:
    """Return at least 17 significant ``digits`` of a positive double and the position of its decimal ``point``.

    The JVM can get the last digit of a large integer wrong, so those are computed with exact decimal arithmetic.
    """
    scale = f"shiftleft(1L, greatest(0, int(log2({value})) - 60))"
    exact = f"string(try_cast(try_cast({value} / {scale} AS bigint) AS decimal(19)) * try_cast({scale} AS decimal(18)))"
    exact_digits = let_sql(
        "exact", exact, "named_struct('digits', exact, 'point', length(exact))"
    )
    parts = f"split(format_string('%.17e', {value}), 'e')"
    jvm_digits = let_sql(
        "s", parts, "named_struct('digits', replace(s[0], '.'), 'point', int(s[1]) + 1)"
    )
    return f"if({value} BETWEEN 1e16 AND 1e35, {exact_digits}, {jvm_digits})"


def _shortest_digits_sql(value: str) -> str:
    """Return the fewest ``digits`` that round-trip to a positive double, with the decimal ``point`` position.

    At each precision, round to nearest and then round up, as a power of two has a wider rounding interval above it.
    """
    candidates = """flatten(transform(sequence(1, 17), p -> transform(
        transform(array(int(substr(long.digits, p + 1) >= '5'), 1), up -> string(bigint(left(long.digits, p)) + up)),
        r -> named_struct('digits', trim(TRAILING '0' FROM r), 'point', long.point + length(r) - p))))"""
    shortest = f"filter({candidates}, c -> double('0.' || c.digits || 'e' || c.point) = {value})[0]"
    return let_sql("long", _digits_sql(value), shortest)


def _format_digits_sql(digits_struct: str) -> str:
    return let_sql(
        "n",
        digits_struct,
        """CASE WHEN n.point <= 0 THEN '0.' || repeat('0', -n.point) || n.digits
                WHEN n.point >= length(n.digits) THEN rpad(n.digits, n.point, '0') || '.0'
                ELSE left(n.digits, n.point) || '.' || substr(n.digits, n.point + 1) END""",
    )
