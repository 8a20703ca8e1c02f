"""Reference SQL for cross-checking the results of the exact queries in DuckDB.

Each package has one file per query in its ``sql`` directory. The statements read the tables through
views of the same names and may use the shared CTEs in ``sources/sql``.
"""

from importlib.resources import files

SHARED_DEFINITIONS = (
    "log_records",
    "edits",
    "edit_categories",
    "timed",
    "timed_categories",
    "revision_categories",
    "latest",
    "terms",
    "rankings",
    "saved_counts",
)


def _read_sql(package: str, name: str) -> str:
    return (
        files(f"revscope.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def with_definitions(query: str) -> str:
    """Prepend the shared CTEs to make a query self-contained."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql('sources', name)})" for name in SHARED_DEFINITIONS
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"


def statement(package: str, name: str) -> str:
    """Return the self-contained reference SQL for a query in the given package."""
    return with_definitions(_read_sql(package, name))


def statement_names(package: str) -> list[str]:
    """List the queries in a package that have reference SQL."""
    sql_dir = files(f"revscope.{package}").joinpath("sql")
    return sorted(entry.name.removesuffix(".sql") for entry in sql_dir.iterdir())
