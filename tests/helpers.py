"""Helpers for building test inputs and comparing results."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pricemend.models.settings import QUICK
from pricemend.schema import CAPTURE_ROW_SCHEMA, FEED_SCHEMA, SCORE_LOG_SCHEMA
from pricemend.sources.workspace import create_local_df

TABLES = (
    "price_history",
    "outage_rows",
    "capture_feed",
    "score_log",
    "history_csv",
    "outage_csv",
)
START_TIME = datetime(2024, 3, 1)
TINY_PRESET = {
    name: replace(settings, tree_budget=2, max_depth=2)
    for name, settings in QUICK.items()
}


def simulate_crash(*_, **__):
    """Raise an error to simulate a failing step."""
    raise ConnectionError("a failure made up for the test")


def capture_time(days=0.0, **kwargs):
    """Return a capture timestamp at the given offset from midnight on 2024-03-01."""
    return START_TIME + timedelta(days=days, **kwargs)


def _make_df(spark, schema, id_column, records):
    columns = StructType.fromDDL(schema).names
    defaults = {
        "captured_at": START_TIME,
        "sent_at": START_TIME,
        "shop_id": 1,
        "item_id": 1,
        "model_id": 1,
    }
    rows = [
        {id_column: row_id, **defaults, **record}
        for row_id, record in enumerate(records, 1)
    ]
    return create_local_df(
        spark, [[row.get(name) for name in columns] for row in rows], schema
    )


def captures(spark, *records):
    """Build history or outage rows from dicts, defaulting to sequential row IDs, other IDs of 1 and null values."""
    return _make_df(spark, CAPTURE_ROW_SCHEMA, "row_id", records)


def messages(spark, *records):
    """Build feed messages from dicts, with the same defaults as ``captures``."""
    return _make_df(spark, FEED_SCHEMA, "message_id", records)


def scores(spark, *records):
    """Build score log rows from dicts, with the same defaults as ``captures``."""
    return _make_df(spark, SCORE_LOG_SCHEMA, "score_id", records)


def values(df, *columns, order=None):
    """Collect columns as tuples (scalars for a single column), sorted by ``order`` or the first column of ``df``."""
    rows = df.orderBy(order or df.columns[0]).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def sql(data_dir, statement, **extra_tables):
    """Run DuckDB SQL over the tables in ``data_dir`` and any extra named Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def query_scalar(data_dir, statement, **extra_tables):
    """Run a DuckDB query and return its scalar result."""
    return sql(data_dir, statement, **extra_tables)[0][0].as_py()


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


@contextmanager
def submit_concurrently(actions):
    """Yield a future per named action. Actions run concurrently because small Spark jobs leave most cores idle."""
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {name: pool.submit(action) for name, action in actions.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def crash_and_resume(job, stream):
    """Fail once after the tables are written but before the batch is committed, then resume."""
    original_apply = job.apply

    def apply_then_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        simulate_crash()

    job.apply = apply_then_crash
    with pytest.raises(StreamingQueryException, match="made up"):
        job.catch_up(stream)
    job.apply = original_apply
    job.catch_up(stream)
