"""Helpers for building small test tables and computing expected results without Spark."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.jobs import plain_sql
from tillhouse.sources.tables import SCHEMAS

START = datetime(2024, 3, 10)


def timestamp_at(**offset) -> datetime:
    """Return a timestamp offset from ``START``, midnight on the day US daylight saving time begins."""
    return START + timedelta(**offset)


def event(event_id, event_ts, event_type="view", **columns) -> dict:
    """Build an activity log row, defaulting to account 1 and no ingestion delay."""
    defaults = {"received_ts": event_ts, "account_id": 1, "sku": "A"}
    return (
        defaults
        | dict(event_id=event_id, event_ts=event_ts, event_type=event_type)
        | columns
    )


def make_account_update(
    change_id, account_id, changed_ts, change_type="update", **columns
) -> dict:
    """Build an account update row, defaulting to no ingestion delay."""
    row = dict(change_id=change_id, account_id=account_id, change_type=change_type)
    return row | {"changed_ts": changed_ts, "received_ts": changed_ts} | columns


def make_checkout(checkout_id, placed_ts, items=(), **columns) -> dict:
    """Build a checkout row with a basket of (sku, quantity, unit_price) tuples."""
    row = dict(
        checkout_id=checkout_id, order_ref=f"R{checkout_id}", placed_ts=placed_ts
    )
    return row | {"basket": list(items)} | columns


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from dicts using the schema of input table ``name``."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_input_df(spark, name: str, rows):
    """Build a DataFrame from dicts using the schema of input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_duckdb_query(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def rows_of(table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, sorted with nulls first."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of :func:`rows_of`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(job, result_df, data_dir: str) -> None:
    """Assert that a job's result matches its reference SQL in column names, types and rows."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(data_dir, plain_sql(job))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert all(map(_values_equal, row, expected_row)), f"{row} != {expected_row}"


def solve_pagerank(nodes, edges):
    """Compute PageRank by solving its linear system directly."""
    index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[index[target], index[source]] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))))
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each Parquet file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@contextmanager
def stopping_at(owner, name: str, when=lambda *args: True):
    """Inject a failure before calls to ``owner.name`` matching ``when`` and assert it is raised."""
    original = getattr(owner, name)
    message = "stopped by the test"

    def inject_failure(*args):
        if when(*args):
            raise RuntimeError(message)
        return original(*args)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match=message
    ):
        yield


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
