"""Safe quoting of SQL identifiers and literals."""

import re


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return a string literal, hex-encoding values with special characters to avoid escaping."""
    if re.fullmatch(r"[\w .:/=<>-]*", value, re.ASCII):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double(value: float | None) -> str:
    """Return a full-precision double literal. Supports infinities and null."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )
