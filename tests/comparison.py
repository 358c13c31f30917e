"""Helpers for comparing Spark results with reference SQL run in DuckDB on the same tables."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.schemas import INPUT_TABLES


def run_sql(statement: str, data_dir: str, **path_overrides: str) -> pa.Table:
    """Run `statement` on the tables in `data_dir`. `path_overrides` maps table names to alternative Parquet paths."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(
                path_overrides.get(name, f"{data_dir}/{name}.parquet")
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual = _normalize_types(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    expected = _normalize_types(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=1e-10,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_idx = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            assert (
                actual.slice(mismatch_idx, 1).to_pylist()
                == expected.slice(mismatch_idx, 1).to_pylist()
            )


def _normalize_types(table: pa.Table) -> pa.Table:
    """Drop the time zone from timestamps and convert lists to sortable strings."""

    def normalize_column(values: pa.ChunkedArray) -> pa.ChunkedArray:
        if pa.types.is_timestamp(values.type):
            return values.cast(pa.timestamp("us"))
        if pa.types.is_list(values.type):
            return pa.chunked_array(
                [[repr(items) for items in values.to_pylist()]], pa.string()
            )
        return values

    return pa.table(
        [normalize_column(values) for values in table.columns], table.column_names
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
