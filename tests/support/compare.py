"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import math

import duckdb

from tests.support.tables import INPUT_SPECS


def records(df):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SPECS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        names = [column[0] for column in cursor.description]
        return [dict(zip(names, row)) for row in cursor.fetchall()]


def assert_same_rows(df, expected, *, rel=1e-9, absolute=1e-9, ordered=False):
    """Assert that the DataFrame's rows equal the expected dictionaries, within a float tolerance."""
    assert all(set(row) == set(df.columns) for row in expected), df.columns
    actual_rows = [tuple(row.values()) for row in records(df)]
    expected_rows = [tuple(row[name] for name in df.columns) for row in expected]
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(a, b, rel, absolute) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{df.columns}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :]
    )[:3]


def _values_match(actual, expected, rel, absolute):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=absolute)
    return actual == expected


def _sort_key(row):
    """Sort by exact values first, since floats may differ slightly between actual and expected rows."""
    exact = [(1, value) if _is_exact(value) else (0, 0) for value in row]
    return exact, [value for value in row if isinstance(value, float)]


def _is_exact(value):
    return value is not None and not isinstance(value, float)
