"""Tests for jobs that persist tables: batch boundaries, failure recovery and idempotency."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    timestamp_at,
    make_account_update,
    make_checkout,
    event,
    get_file_mtimes,
    make_input_df,
    run_duckdb_query,
    rows_of,
    stopping_at,
    write_tables,
)
from tillhouse.plans.accounts.history import AccountHistory, account_version_history
from tillhouse.plans.accounts.purge import EventArchive, deleted_account_purge
from tillhouse.plans.accounts.snapshot import AccountSnapshot, account_snapshot_merge
from tillhouse.plans.activity.daily_summary import DailyActivity, daily_activity_refresh
from tillhouse.plans.orders.quality import order_quality_report
from tillhouse.plans.payments.settlement_files import PaymentStore, payment_file_load
from tillhouse.plans.sales.order_lines import load_order_lines
from tillhouse.plans.sales.revenue import daily_revenue_report
from tillhouse.runtime import files
from tillhouse.sources.dated import DatedTable
from tillhouse.sources.tables import SchemaMismatchError, read_table


@pytest.mark.parametrize(
    ("job", "last_step"),
    [
        (account_snapshot_merge, "commits/1.json"),
        (account_version_history, "commits/1.json"),
        (daily_activity_refresh, "finished/1"),
    ],
)
def test_backfill_resumes_and_is_idempotent(
    spark, awkward_dir, tmp_path, job, last_step
):
    with stopping_at(
        files,
        "publish",
        lambda _spark, _staging_path, target: target.endswith(last_step),
    ):
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(job, job(spark, awkward_dir, str(tmp_path)), awkward_dir)

    mtimes_before = get_file_mtimes(tmp_path)
    assert_matches_sql(job, job(spark, awkward_dir, str(tmp_path)), awkward_dir)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_stale_update_does_not_overwrite_or_undelete_account(spark, tmp_path):
    snapshot = AccountSnapshot(spark, str(tmp_path))
    old_ts = timestamp_at(days=1)
    new_ts = timestamp_at(days=2)
    batches = [
        [
            make_account_update(1, 1, new_ts, tier="gold"),
            make_account_update(2, 2, new_ts, "delete"),
            make_account_update(3, 3, new_ts, "delete"),
        ],
        [
            make_account_update(4, 1, old_ts, tier="basic"),
            make_account_update(5, 2, old_ts),
            make_account_update(6, 3, new_ts),
        ],
    ]
    for batch_id, changes in enumerate(batches):
        snapshot.merge(batch_id, make_input_df(spark, "account_updates", changes))
    tiers_df = snapshot.live_accounts().select("account_id", "tier")
    assert rows_of(tiers_df) == [(1, "gold"), (3, None)]


def test_late_update_splits_existing_version(spark, tmp_path):
    history = AccountHistory(spark, str(tmp_path))
    gold_updates = [
        make_account_update(1, 1, timestamp_at(days=1), tier="gold"),
        make_account_update(2, 1, timestamp_at(days=3), tier="gold"),
    ]
    history.merge(0, make_input_df(spark, "account_updates", gold_updates))
    assert rows_of(history.versions()) == [
        (1, 1, "gold", None, timestamp_at(days=1), None)
    ]

    history.merge(
        1,
        make_input_df(
            spark,
            "account_updates",
            [make_account_update(3, 1, timestamp_at(days=2), tier="plus")],
        ),
    )
    assert rows_of(history.versions()) == [
        (1, 1, "gold", None, timestamp_at(days=1), timestamp_at(days=2)),
        (1, 2, "plus", None, timestamp_at(days=2), timestamp_at(days=3)),
        (1, 3, "gold", None, timestamp_at(days=3), None),
    ]


def test_late_events_rewrite_only_affected_partitions(spark, tmp_path):
    activity = DailyActivity(spark, str(tmp_path))
    initial_events = [event(1, timestamp_at(days=0)), event(2, timestamp_at(days=1))]
    activity.load(0, make_input_df(spark, "activity_log", initial_events))
    unaffected_mtimes = get_file_mtimes(tmp_path / "summary" / "event_date=2024-03-11")

    late_df = make_input_df(
        spark,
        "activity_log",
        [
            initial_events[0],
            event(3, timestamp_at(days=0), received_ts=timestamp_at(days=5)),
        ],
    )
    with stopping_at(DatedTable, "replace_dates"):
        activity.load(1, late_df)
    activity.load(1, late_df)
    assert rows_of(activity.summary()) == [
        (date(2024, 3, 10), "view", 2, 1, 0),
        (date(2024, 3, 11), "view", 1, 1, 0),
    ]
    assert unaffected_mtimes.items() < get_file_mtimes(tmp_path / "summary").items()


def test_null_timestamp_event_does_not_rescan_earlier_events(spark, tmp_path):
    def load_batch(batch_id, *events):
        activity.load(batch_id, make_input_df(spark, "activity_log", events))

    activity = DailyActivity(spark, str(tmp_path))
    null_ts_events = [
        event(day, None, received_ts=timestamp_at(days=day), account_id=day % 2)
        for day in range(3)
    ]
    load_batch(0, null_ts_events[0])
    load_batch(1, null_ts_events[1])
    for path in get_file_mtimes(tmp_path / "news" / "0" / "events"):
        path.write_bytes(b"spoilt for the test, so that reading it would fail")
    load_batch(2, null_ts_events[1], null_ts_events[2])
    assert rows_of(activity.summary()) == [(None, "view", 3, 2, 0)]


@pytest.mark.parametrize("kind", [AccountSnapshot, AccountHistory])
def test_small_batch_has_bounded_write_amplification(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path))
    initial_batch = [
        make_account_update(n, n % 2000, timestamp_at(minutes=n), tier=str(n))
        for n in range(10_000)
    ]
    table.merge(0, make_input_df(spark, "account_updates", initial_batch))
    small_batch = [
        make_account_update(10_000 + n, n, timestamp_at(days=9), tier="gold")
        for n in range(0, 2000, 100)
    ]
    table.merge(1, make_input_df(spark, "account_updates", small_batch))
    (layer_dir,) = tmp_path.glob("data/1-*")
    assert len(small_batch) <= pq.read_table(layer_dir).num_rows <= 2 * len(small_batch)


def test_reloading_dates_overwrites_order_line_partitions(spark, tmp_path):
    def load_checkouts(*checkouts):
        checkouts_df = make_input_df(spark, "checkouts", checkouts)
        products_df = make_input_df(spark, "products", [])
        return rows_of(
            load_order_lines(checkouts_df, products_df, str(tmp_path)).select(
                "checkout_id", "sku"
            )
        )

    old_basket = [("old", 1, Decimal(1))]
    new_basket = [("new", 1, Decimal(1))]
    load_checkouts(
        *[make_checkout(day, timestamp_at(days=day), old_basket) for day in (1, 2, 3)]
    )
    assert load_checkouts(
        make_checkout(1, timestamp_at(days=1), new_basket),
        make_checkout(2, timestamp_at(days=2)),
    ) == [(1, "new"), (3, "old")]


def test_reloading_payment_files_does_not_duplicate_lines(spark, awkward_dir, tmp_path):
    store = PaymentStore(spark, str(tmp_path))
    lines_df = read_table(spark, awkward_dir, "payment_lines")
    store.load(lines_df.filter(F.col("file_name") == "a.csv"))
    with stopping_at(
        DatedTable, "append_new", lambda table, *_: table == store.quarantine
    ):
        store.load(lines_df)
    statuses_df = payment_file_load(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(payment_file_load, statuses_df, awkward_dir)

    columns = ["line_id", "file_name", "raw_line", "status"]
    invalid_df = lines_df.join(statuses_df.filter("status <> 'ok'"), "line_id")
    assert rows_of(store.quarantine.read().select(columns)) == rows_of(
        invalid_df.select(columns)
    )


@pytest.fixture
def purge_dir(tmp_path):
    """Input where deleted account 2 owns no rows on March 10, some on the 11th and all on the 12th."""
    day_accounts = [(0, 1), (1, 1), (1, None), (1, 2), (2, 2)]
    events = [
        event(n, timestamp_at(days=day), account_id=account_id)
        for n, (day, account_id) in enumerate(day_accounts)
    ]
    updates = [make_account_update(1, 2, timestamp_at(days=-9), "delete")]
    return write_tables(
        tmp_path / "data", activity_log=events * 2, account_updates=updates
    )


def stored_event_ids(directory):
    """Return sorted event IDs from all Parquet files under a directory, including hidden files."""
    rows = (
        row
        for path in directory.rglob("*.parquet")
        for row in pq.read_table(path).to_pylist()
    )
    return sorted(row["event_id"] for row in rows if "event_id" in row)


def interrupt_purge_at(step):
    if step == "emptying":
        return stopping_at(DatedTable, "replace_all", lambda _table, df: df.isEmpty())
    return stopping_at(
        files, "publish", lambda _spark, _staging_path, target: target.endswith(step)
    )


@pytest.mark.parametrize("step", ["stored", "saved", "finished", "emptying"])
def test_purge_recovers_from_failure_and_leaves_no_deleted_rows(
    spark, purge_dir, tmp_path, step
):
    archive_dir = tmp_path / "archive"
    source_mtimes = get_file_mtimes(tmp_path / "data")
    with interrupt_purge_at(step):
        deleted_account_purge(spark, purge_dir, str(archive_dir))
    unaffected_mtimes = get_file_mtimes(
        archive_dir / "events" / "received_date=2024-03-10"
    )
    if step == "finished":
        # Simulate a failure before the partition's new files were committed.
        for path in get_file_mtimes(
            archive_dir / "events" / "received_date=2024-03-11"
        ):
            (path.parent / "_temporary").mkdir(exist_ok=True)
            path.rename(path.parent / "_temporary" / path.name)

    for _ in range(2):
        report_df = deleted_account_purge(spark, purge_dir, str(archive_dir))
        assert_matches_sql(deleted_account_purge, report_df, purge_dir)
    assert (
        stored_event_ids(archive_dir)
        == stored_event_ids(archive_dir / "events")
        == [0, 0, 1, 1, 2, 2]
    )
    assert (
        step == "stored"
        or unaffected_mtimes.items() < get_file_mtimes(archive_dir).items()
    )
    assert get_file_mtimes(tmp_path / "data") == source_mtimes

    EventArchive(spark, str(archive_dir)).purge(spark.range(1, 2).toDF("account_id"))
    assert stored_event_ids(archive_dir) == [2, 2]


def test_revenue_report_validates_schemas_before_overwrite(spark, tmp_path):
    orders = [
        make_checkout(1, timestamp_at(), [("A", 3, Decimal("0.01"))], currency=" usd")
    ]
    rates = [dict(currency="USD", rate_date=date(2024, 1, 1), eur_rate=Decimal("0.5"))]
    data_dir = write_tables(tmp_path / "data", checkouts=orders, exchange_rates=rates)
    for _ in range(2):
        report_df = daily_revenue_report(spark, data_dir, str(tmp_path / "out"))
        assert rows_of(report_df) == [
            (date(2024, 3, 10), "guest", 1, 0, Decimal("0.02"))
        ]

    mtimes_before = get_file_mtimes(tmp_path / "out")
    drifted_rates = run_duckdb_query(
        data_dir, "SELECT currency, eur_rate::DOUBLE AS eur_rate FROM exchange_rates"
    )
    pq.write_table(drifted_rates, f"{data_dir}/exchange_rates.parquet")
    with pytest.raises(
        SchemaMismatchError, match="rate_date .* missing; eur_rate .* double"
    ):
        daily_revenue_report(spark, data_dir, str(tmp_path / "out"))
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_invalid_rows_are_written_with_all_failed_rules(spark, tmp_path):
    valid_line = dict(l_orderkey=1, l_partkey=1, l_suppkey=1, l_linenumber=1)
    data_dir = write_tables(
        tmp_path / "data",
        orders=[dict(o_orderkey=1, o_totalprice=-1.0, o_orderdate=timestamp_at())],
        lineitem=[
            valid_line,
            valid_line
            | dict(l_linenumber=2, l_partkey=None, l_shipdate=timestamp_at(days=-1)),
        ],
        part=[dict(p_partkey=1)],
        supplier=[dict(s_suppkey=1)],
    )
    order_quality_report(spark, data_dir, str(tmp_path))
    failed_orders = pq.read_table(
        tmp_path / "failed_orders", columns=["o_orderkey", "failed_rules"]
    )
    failed_lines = pq.read_table(
        tmp_path / "failed_lines", columns=["l_linenumber", "failed_rules"]
    )
    assert rows_of(failed_orders) == [
        (1, ["order_unknown_customer", "order_bad_price"])
    ]
    assert rows_of(failed_lines) == [(2, ["line_unknown_part", "line_ships_early"])]
