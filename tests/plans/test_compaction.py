"""Test that compaction preserves and sorts all rows and recovers from interruptions."""

import math
from itertools import groupby
from unittest import mock

import pytest
from pyspark.sql import Observation

from tests.support import (
    timestamp_at,
    event,
    get_file_mtimes,
    sort_rows,
    rows_of,
    stopping_at,
    write_tables,
)
from tillhouse.plans.activity import compaction
from tillhouse.plans.activity.compaction import (
    CompactingEventTable,
    activity_table_compaction,
)
from tillhouse.runtime import files
from tillhouse.sources.tables import read_table

ROWS_PER_FILE = 70


@pytest.fixture
def stored(spark, awkward_dir, tmp_path):
    """An uncompacted table of small files, and the rows that every read must return."""
    events = read_table(spark, awkward_dir, "activity_log")
    table = CompactingEventTable(spark, str(tmp_path))
    table.store(events)
    return table, rows_of(events)


def collect_sorted_events(df):
    return sort_rows(row[3:] for row in rows_of(df))


def test_compacts_each_month_into_few_sorted_files(
    spark, awkward_dir, tmp_path, stored
):
    result = activity_table_compaction(spark, awkward_dir, str(tmp_path), ROWS_PER_FILE)
    assert collect_sorted_events(result) == stored[1]
    for month, rows in groupby(rows_of(result), lambda row: row[0]):
        rows = list(rows)
        sizes = [
            len(list(file_rows)) for _, file_rows in groupby(rows, lambda row: row[1])
        ]
        positions = [
            (file_number, n + 1)
            for file_number, size in enumerate(sizes, 1)
            for n in range(size)
        ]
        keys = [(row[6], row[3]) for row in rows]
        assert [row[1:3] for row in rows] == positions and keys == sort_rows(keys)
        assert {row[5].date().replace(day=1) for row in rows} == {month}
        assert max(sizes) <= ROWS_PER_FILE and len(sizes) <= 2 * math.ceil(
            len(rows) / ROWS_PER_FILE
        )


def test_interruption_does_not_affect_readers_or_compacted_months(tmp_path, stored):
    table, expected = stored
    pre_compaction_df = table.read()
    with stopping_at(
        files, "publish", lambda _spark, _src, dst: dst.endswith("months/2024-03-01")
    ):
        table.compact(ROWS_PER_FILE)
    assert collect_sorted_events(table.read()) == expected

    table.compact(ROWS_PER_FILE)
    compacted_mtimes = get_file_mtimes(tmp_path)
    table.compact(ROWS_PER_FILE)
    assert get_file_mtimes(tmp_path) == compacted_mtimes
    assert collect_sorted_events(table.read().dropna(subset="file_number")) == expected
    assert collect_sorted_events(pre_compaction_df) == expected


def test_output_with_missing_rows_is_not_published(stored):
    table, expected = stored
    read = compaction.read_folders
    with mock.patch.object(
        compaction, "read_folders", lambda *args: read(*args).distinct()
    ):
        with pytest.raises(compaction.CompactionError):
            table.compact(ROWS_PER_FILE)
    assert collect_sorted_events(table.read()) == expected


@pytest.fixture
def odd_month(spark, tmp_path):
    """Like :func:`stored`, for 120 rows in one month with nulls, empty strings and duplicates."""
    rows = [
        event(n, timestamp_at(days=n % 3), account_id=n % 4 or None) for n in range(90)
    ]
    rows += [
        event(90, None, received_ts=timestamp_at(), account_id=None, payload="")
    ] * 30
    events = read_table(
        spark, write_tables(tmp_path / "data", activity_log=rows), "activity_log"
    )
    table = CompactingEventTable(spark, str(tmp_path / "table"))
    table.store(events)
    return table, rows_of(events)


def test_small_files_are_fingerprinted_without_an_extra_scan(odd_month):
    table, expected = odd_month
    with mock.patch.object(
        compaction, "_fingerprint", wraps=compaction._fingerprint
    ) as spy:
        table.compact(40)
    (fingerprint_call,) = spy.call_args_list
    assert not any("/small/" in path for path in fingerprint_call.args[0].inputFiles())
    rows = rows_of(table.read())
    keys = [(row[6], row[3]) for row in rows]
    assert collect_sorted_events(table.read()) == expected and keys == sort_rows(keys)
    sizes = {
        file: len(list(file_rows))
        for file, file_rows in groupby(rows, lambda row: row[1])
    }
    assert list(sizes) == list(range(1, len(sizes) + 1))
    assert max(sizes.values()) <= 40 and len(sizes) <= 6


def test_output_with_a_changed_value_is_not_published(odd_month):
    table, _ = odd_month
    read = compaction.read_folders
    with mock.patch.object(
        compaction, "read_folders", lambda *args: read(*args).fillna("")
    ):
        with pytest.raises(compaction.CompactionError):
            table.compact(1000)


def test_task_retry_does_not_fail_validation(odd_month):
    table, expected = odd_month
    with mock.patch.object(Observation, "get", {"rows": 240, "hashes": 0}):
        table.compact(1000)
    assert collect_sorted_events(table.read().dropna(subset="file_number")) == expected
