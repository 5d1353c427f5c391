"""Helpers for comparing results as multisets of rows."""

from collections import Counter
from pathlib import Path

import duckdb

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def to_multiset(rows):
    """Convert rows to a multiset, rounding doubles to 12 significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(f"{v:.12g}" if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows such as {list(missing)[:3]}"
    )


def assert_matches_sql(df, sql, data_dir):
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        types = (str(data_type).lower() for data_type in result.types)
        assert df.dtypes == [
            (c, _SPARK_TYPES.get(t, t)) for c, t in zip(result.columns, types)
        ]
        assert_same_rows(df, result.fetchall())
