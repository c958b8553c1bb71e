"""Helpers for validating required columns and quoting column names in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a ValueError listing any required columns missing from `source`."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{source} lacks the column(s) {', '.join(missing)}")
