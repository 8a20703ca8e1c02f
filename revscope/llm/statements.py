"""Brute-force reference SQL for cross-checking the results of the exact queries in DuckDB."""

from importlib.resources import files


def get_sql_statement(query_name: str) -> str:
    """Load the reference SQL for a query. It expects each table to be registered as a view of the same name."""
    return (
        files(__package__)
        .joinpath("sql", f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )
