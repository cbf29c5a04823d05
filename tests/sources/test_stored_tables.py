from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    timestamp_at,
    event,
    get_file_mtimes,
    rows_of,
    stopping_at,
    write_tables,
)
from tillhouse.runtime import files, scratch
from tillhouse.session import overridden
from tillhouse.sources.arrivals import write_arrival_batches
from tillhouse.sources.dated import DatedTable
from tillhouse.sources.tables import read_table
from tillhouse.sources.versioned import VersionedTable

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
DATED_SCHEMA = "id int, day date"
COUNTS_SCHEMA = "name string, total bigint"


@pytest.fixture
def dated(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), DATED_SCHEMA, "day")
    table.replace_dates(
        spark.createDataFrame([(1, MONDAY), (2, TUESDAY), (3, None)], DATED_SCHEMA)
    )
    return table


@pytest.fixture
def counts(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, "name", max_layers=3)


def add(table, batch_id, *rows):
    def sum_totals(combined_df):
        return combined_df.groupBy("name").agg(F.sum("total").alias("total"))

    table.upsert(
        batch_id, table.spark.createDataFrame(list(rows), COUNTS_SCHEMA), sum_totals
    )


def test_read_filters_by_date(dated):
    assert rows_of(dated.read({None, TUESDAY, date.max})) == [(2, TUESDAY), (3, None)]
    assert rows_of(dated.read(set())) == []


def test_append_inserts_only_new_ids(spark, dated):
    df = spark.createDataFrame([(1, MONDAY), (3, None), (4, None)], DATED_SCHEMA)
    for _ in range(2):
        dated.append_new(df, "id", dated.dates_in(df))
    assert rows_of(dated.read()) == [(1, MONDAY), (2, TUESDAY), (3, None), (4, None)]


def test_append_ignores_uncommitted_files_from_failed_write(spark, dated, tmp_path):
    df = spark.createDataFrame([(4, MONDAY)], DATED_SCHEMA)
    orphaned_task_dir = tmp_path / "_temporary" / "0" / "task_0_0000_m_000000"
    df.write.partitionBy("day").parquet(str(orphaned_task_dir))
    dated.append_new(df, "id", {MONDAY})
    assert rows_of(dated.read({MONDAY})) == [(1, MONDAY), (4, MONDAY)]


def test_replace_dates_overwrites_or_clears_only_target_partitions(
    spark, dated, tmp_path
):
    unaffected_mtimes = get_file_mtimes(tmp_path / f"day={TUESDAY}")
    dated.replace_dates(
        spark.createDataFrame([(9, MONDAY)], DATED_SCHEMA), {MONDAY, None}
    )
    assert rows_of(dated.read()) == [(2, TUESDAY), (9, MONDAY)]
    assert get_file_mtimes(tmp_path / f"day={TUESDAY}") == unaffected_mtimes


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    day = F.when(F.col("id") == 0, TUESDAY).otherwise(MONDAY)
    df = spark.range(200_000, numPartitions=8).withColumns(
        {"id": F.hash("id"), "day": day}
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }
    with overridden(spark, small_partition_conf):
        DatedTable(spark, str(tmp_path), DATED_SCHEMA, "day").replace_dates(df)
    assert len(get_file_mtimes(tmp_path / f"day={MONDAY}")) > 3


def test_upsert_is_idempotent_and_writes_only_affected_rows(counts, tmp_path):
    add(counts, 0, ("a", 1), ("b", 1), ("c", 1), (None, 1))
    for _ in range(2):
        add(counts, 1, (None, 5))
    assert rows_of(counts.read()) == [(None, 6), ("a", 1), ("b", 1), ("c", 1)]
    (layer_dir,) = tmp_path.glob("data/1-*")
    assert rows_of(counts.spark.read.parquet(str(layer_dir))) == [(None, 6)]


def test_compaction_enforces_max_layers(counts):
    for batch_id, expected_layers in enumerate([1, 2, 3, 1, 2]):
        add(counts, batch_id, ("all", 1), (str(batch_id), 1))
        per_batch_rows = [(str(n), 1) for n in range(batch_id + 1)]
        assert rows_of(counts.read()) == [*per_batch_rows, ("all", batch_id + 1)]
        assert (
            len({Path(path).parent for path in counts.read().inputFiles()})
            == expected_layers
        )


def test_readers_see_only_committed_batches(counts):
    add(counts, 0, ("a", 1))
    snapshot_df = counts.read()
    with stopping_at(files, "publish"):
        add(counts, 1, ("a", 1), ("b", 1))
    assert rows_of(counts.read()) == [("a", 1)]
    add(counts, 1, ("a", 1), ("b", 1))
    assert rows_of(counts.read()) == [("a", 2), ("b", 1)]
    assert rows_of(snapshot_df) == [("a", 1)]


def test_out_of_order_batch_is_rejected(counts):
    add(counts, 10, ("a", 1))
    with pytest.raises(ValueError, match="batch 9 cannot follow batch 10"):
        add(counts, 9, ("a", 1))


def test_batches_follow_arrival_order_and_reject_different_input(
    spark, tmp_path, awkward_dir
):
    events = [event(n, timestamp_at(hours=n)) for n in reversed(range(40))]
    feed_df = read_table(
        spark, write_tables(tmp_path / "data", activity_log=events), "activity_log"
    )
    batches = write_arrival_batches(feed_df, str(tmp_path / "batches"), 4)
    ids_by_batch = [
        [row[0] for row in rows_of(spark.read.parquet(path))]
        for path in batches.values()
    ]
    assert len(ids_by_batch) == 4
    assert sum(ids_by_batch, []) == list(range(40))

    assert write_arrival_batches(feed_df, str(tmp_path / "batches"), 7) == batches
    other_feed_df = read_table(spark, awkward_dir, "activity_log")
    with pytest.raises(ValueError, match="another input"):
        write_arrival_batches(other_feed_df, str(tmp_path / "batches"), 4)


def test_scratch_table_collects_metrics_on_write_and_can_be_discarded(spark):
    table = scratch.ScratchTable(spark.range(5), "numbers", total=F.sum("id"))
    assert (table.count, table.measures, table.rows.count()) == (5, {"total": 10}, 5)
    table.discard()
    assert not files.exists(spark, table.folder)


def cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_is_under_shared_checkpoint_dir():
    assert (
        Path("/shared")
        in Path(scratch.new_scratch_path(cluster_session("/shared"), "x")).parents
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session(None), "x")
