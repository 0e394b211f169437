"""Helpers for building small inputs and comparing results."""

import glob
import json
import math
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatgauge.frames import create_small_df
from chatgauge.plans.catalog import QUERIES
from chatgauge.sources.tables import SCHEMAS, table_path

START = datetime(2024, 3, 9, 23, 58, tzinfo=timezone.utc)


def time_at(minutes=0, seconds=0, days=0):
    """Return a timestamp offset from ``START``, which is two minutes before midnight UTC."""
    return START + timedelta(days=days, minutes=minutes, seconds=seconds)


def table(spark, table_name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return create_small_df(spark, rows, SCHEMAS[table_name])


def write_rows(path, table_name, rows):
    """Write one Parquet file with the schema of the named input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def make_wire_record(offset, message, arrived_at, topic="t", ts=None, **fields):
    """Build a synthetic ``chat_wire`` row. The scrape timestamp ``ts`` defaults to ``arrived_at``."""
    scraped_at = (ts or arrived_at).isoformat()
    defaults = {
        "message_id": f"m{offset}",
        "video_id": "v",
        "message": message,
        "timestamp": scraped_at,
    }
    return (
        topic,
        0,
        offset,
        arrived_at,
        None,
        json.dumps({**defaults, **fields}).encode(),
    )


def collect_dicts(df):
    """Collect the DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns))),
        key=_sort_key,
    )


def apply_to_texts(spark, expression, texts):
    """Evaluate an expression on a ``text`` column built from ``texts`` and return the results in input order."""
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return df.select(expression.alias("value")).toArrow()["value"].to_pylist()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            files = glob.glob(f"{path}/*.parquet") if os.path.isdir(path) else [path]
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet({files})"
            )
        return pa.table(connection.sql(sql))


def run_selected_queries(request, spark, data_dir):
    """Run the queries for the selected tests that use the calling fixture and return futures keyed by query name.

    Planning dominates the runtime of small queries, so running a few concurrently speeds up the suite considerably.
    """
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if value.tzinfo
            else value
        )
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _is_close(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables are equal within floating-point tolerance, ignoring row order."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    left, right = (
        sorted(
            (_normalize_value(tuple(row.values())) for row in arrow_table.to_pylist()),
            key=_sort_key,
        )
        for arrow_table in tables
    )
    mismatches = [pair for pair in zip(left, right) if not _is_close(*pair)]
    assert mismatches[:2] == []
    assert len(left) == len(right)


def assert_approx_quantile(value, values, quantile, error=0.001):
    """Assert that ``value`` is in ``values`` and its relative rank is within ``error`` of ``quantile``."""
    assert value in values
    assert sum(x < value for x in values) / len(values) <= quantile + error
    assert sum(x <= value for x in values) / len(values) >= quantile - error
