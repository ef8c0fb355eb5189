"""Helpers for comparing results as multisets of rows."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from karyoflow.queries.definitions import with_shared_views
from karyoflow.sources.tables import SCHEMAS

TOLERANCE = 1e-9


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in a study."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{path / '*.parquet' if path.is_dir() else path}')"
        )
    return connection


def run_query(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may use the shared views from the SQL definitions."""
    return connect(data_dir).sql(with_shared_views(query)).fetchall()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ by `TOLERANCE`."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    unsortable_checks = pa.types.is_floating, pa.types.is_nested
    sort_columns = [
        field.name
        for field in actual.schema
        if not any(check(field.type) for check in unsortable_checks)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    if pa.types.is_map(actual.type):
        assert list(map(dict, actual.to_pylist())) == list(
            map(dict, expected.to_pylist())
        ), name
    elif pa.types.is_list(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        assert actual.type == expected.type and actual.is_null().equals(
            expected.is_null()
        ), name
        arrays = [values.fill_null(0).to_numpy() for values in (actual, expected)]
        np.testing.assert_allclose(
            *arrays, rtol=1e-12, atol=TOLERANCE, equal_nan=False, err_msg=name
        )
    else:
        assert (
            actual.type == expected.type
        ), f"{name} is {actual.type} instead of {expected.type}"
        if not actual.equals(expected):
            differences = (
                pair
                for pair in zip(actual.to_pylist(), expected.to_pylist())
                if pair[0] != pair[1]
            )
            pytest.fail(f"{name} differs, first in {next(differences)}")


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with None values first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def approx_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return expected rows for comparison with `collect_sorted`, allowing floats to differ by `TOLERANCE`."""
    return [
        tuple(
            (
                pytest.approx(value, rel=0, abs=TOLERANCE)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in sort_rows(rows)
    ]
