"""Helpers for comparing Spark results with DuckDB results or with each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetcarbon.crosscheck import TRIP_RELATIONS_SQL_PATH


def duckdb_over(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in a directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path if path.is_file() else path / "**" / "*.parquet"
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_duckdb_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with duckdb_over(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def query_shared_relations(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a statement that may use `trips`, `decade_trips` and the other shared relations."""
    return run_duckdb_sql(
        data_dir, f"{TRIP_RELATIONS_SQL_PATH.read_text()} SELECT * FROM ({statement})"
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_keys = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    float_keys = {
        name: table[name].cast(pa.float32())
        for name in table.column_names
        if name not in exact_keys
    }
    sort_keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, with a floating-point tolerance to allow for summation order."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name
