"""Quoting and binding for generated Spark SQL expressions."""

from collections.abc import Iterable, Mapping


def literal(text: str) -> str:
    """Quote text as a string literal, escaped to prevent Spark SQL variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def literals(values: Iterable[str]) -> str:
    """Quote strings as a comma-separated list of literals."""
    return ", ".join(literal(value) for value in values)


def identifier(name: str) -> str:
    """Quote a column or field name."""
    return "`" + name.replace("`", "``") + "`"


def struct_sql(fields: Mapping[str, str]) -> str:
    """Build a ``named_struct`` from a mapping of field names to SQL expressions."""
    arguments = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({arguments})"


def let_sql(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` for reuse in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def matches_sql(text: str, pattern: str) -> str:
    """Check whether the entire string matches. Unlike ``$``, the end anchor rejects a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"
