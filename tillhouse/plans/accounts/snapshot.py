"""The current state of every account, merged from batches of changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.ranking import latest_per_key
from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.sources.arrivals import DEFAULT_BATCHES, backfill
from tillhouse.sources.tables import read_table
from tillhouse.sources.versioned import DEFAULT_MAX_LAYERS, VersionedTable

_ACCOUNTS_SCHEMA = (
    "account_id bigint, change_id bigint, changed_ts timestamp_ntz, change_type string, "
    "email string, tier string, market string, referrer_id bigint"
)


def is_delete() -> Column:
    """Return a predicate that is true for changes that delete an account."""
    return F.col("change_type") == "delete"


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return each account's latest change by effective time, breaking ties by change id."""
    return latest_per_key(changes, ["account_id"], ["changed_ts", "change_id"])


class AccountSnapshot:
    """A persisted table holding the latest change for each account.

    Deletes are kept as tombstones so that an older, late-arriving change cannot restore an account.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_layers: int = DEFAULT_MAX_LAYERS
    ) -> None:
        self._table = VersionedTable(
            spark, path, _ACCOUNTS_SCHEMA, "account_id", max_layers=max_layers
        )

    def merge(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert a batch of account updates. Atomic, and idempotent per ``batch_id``."""
        self._table.upsert(batch_id, updates.drop("received_ts"), deciding_changes)

    def live_accounts(self) -> DataFrame:
        """Return the non-deleted accounts as of the last committed batch."""
        return self._table.read().filter(~is_delete()).drop("change_type")


def account_snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge account updates into the snapshot table in batches and return its live accounts."""
    output_dir = output_dir or new_scratch_path(spark, "account-snapshot")
    snapshot = AccountSnapshot(spark, f"{output_dir}/accounts")
    updates = read_table(spark, data_dir, "account_updates")
    backfill(updates, f"{output_dir}/batches", batches, snapshot.merge)
    return snapshot.live_accounts()
