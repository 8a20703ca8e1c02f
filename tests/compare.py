"""Helpers for inspecting results, files and query plans, and for comparing results against DuckDB."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from revscope.sources.tables import SCHEMAS, table_path
from revscope.statements import with_definitions

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return conn


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query, which may reference the shared definitions, and return its rows."""
    with connect(data_dir) as conn:
        return conn.sql(with_definitions(sql)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as plain tuples in a deterministic order."""
    return _sort_rows([tuple(row) for row in df.collect()])


def read_report_lines(report_dir: Path) -> list[str]:
    """Read a report's lines in part-file order."""
    text = b"".join(
        part_file.read_bytes() for part_file in sorted(report_dir.glob("part-*"))
    ).decode()
    return text.split("\n")[:-1]


def final_plan(df: DataFrame) -> str:
    """Execute a small query and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as a self-contained SQL query."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        actual_schema = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes]
        assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(collect_rows(result), expected.fetchall())


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        non_float_key = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=floats_last_key)


def _same_value(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-15)
    return ours == theirs
