"""Helpers for building small tables and comparing results."""

import datetime as dt
import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askloom.sources.tables import SCHEMAS

START_TIME = dt.datetime(2025, 3, 1, tzinfo=dt.UTC)


def at(**offset):
    """Return the timestamp at the given offset from ``START_TIME``."""
    return START_TIME + dt.timedelta(**offset)


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    """Create a DataFrame. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def append_table_file(data_dir, name, rows):
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = rows if isinstance(rows, pa.Table) else create_arrow_table(name, rows)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(data_dir, **tables):
    """Write the given tables as Parquet and return the data directory."""
    for name, rows in tables.items():
        append_table_file(data_dir, name, rows)
    return str(data_dir)


def read_table_rows(data_dir, name):
    """Read a table's rows as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(query, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_sorted_tuples(result):
    """Convert a DataFrame or Arrow table to sorted tuples, normalizing timestamps to naive UTC."""

    def normalize_timestamp(value):
        is_tz_aware = isinstance(value, dt.datetime) and value.tzinfo
        return value.astimezone(dt.UTC).replace(tzinfo=None) if is_tz_aware else value

    def sort_key(row):
        return [
            (v is not None, repr(v) if isinstance(v, list | dict) else v) for v in row
        ]

    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(
        (tuple(map(normalize_timestamp, row.values())) for row in table.to_pylist()),
        key=sort_key,
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that both results contain the same rows, ignoring order."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, query, data_dir):
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = run_sql(query, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected)


def get_physical_plan(df, capsys):
    """Return a DataFrame's formatted physical plan as a string."""
    df.explain("formatted")
    return capsys.readouterr().out


def reference_token_set(text):
    """Return the set of lowercase tokens in a text, computed without Spark."""
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def reference_token_f1(left, right):
    """Return the token F1 score of two texts, computed without Spark."""
    left = reference_token_set(left)
    right = reference_token_set(right)
    return 2 * len(left & right) / max(len(left) + len(right), 1)
