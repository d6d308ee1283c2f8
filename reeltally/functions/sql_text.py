"""Quoting helpers for Spark SQL statements that don't support parameter binding."""


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote a table or column name."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
