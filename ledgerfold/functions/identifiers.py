"""Helpers for column and table identifiers in Spark SQL."""


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def unqualified_table_name(table: str) -> str:
    """Return the last part of a qualified table name such as ``sales.orders``."""
    return table.rpartition(".")[2]
