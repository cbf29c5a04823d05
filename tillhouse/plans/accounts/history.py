"""SCD Type 2 history of each account's tier and market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.ordered import KeyRangePartitioner
from tillhouse.operators.ranking import latest_per_key
from tillhouse.operators.versions import mark_versions
from tillhouse.plans.accounts.snapshot import is_delete
from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.sources.arrivals import DEFAULT_BATCHES, backfill
from tillhouse.sources.tables import read_table
from tillhouse.sources.versioned import DEFAULT_MAX_LAYERS, VersionedTable

_TRACKED_COLUMNS = ("tier", "market")
_CHANGE_COLUMNS = (
    "account_id",
    "changed_ts",
    "change_id",
    "change_type",
    *_TRACKED_COLUMNS,
)
_HISTORY_SCHEMA = (
    "account_id bigint, changed_ts timestamp_ntz, change_id bigint, change_type string, "
    "tier string, market string, version_number bigint, valid_to timestamp_ntz"
)


class AccountHistory:
    """A persisted table of all account changes, with those that start a version marked.

    Each batch recomputes versions for the accounts it touches, which corrects the history around
    late-arriving changes. Only new or changed rows are written.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_layers: int = DEFAULT_MAX_LAYERS
    ) -> None:
        self._table = VersionedTable(
            spark,
            path,
            _HISTORY_SCHEMA,
            "account_id",
            within_key=["changed_ts"],
            max_layers=max_layers,
        )

    def merge(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert a batch of account updates. Atomic, and idempotent per ``batch_id``."""
        self._table.upsert(
            batch_id, updates.select(*_CHANGE_COLUMNS), _mark_account_versions
        )

    def versions(self) -> DataFrame:
        """Return versions as of the last committed batch; open ones have a null ``valid_to``."""
        return (
            self._table.read()
            .filter(F.col("version_number").isNotNull())
            .withColumnRenamed("changed_ts", "valid_from")
            .select(
                "account_id",
                "version_number",
                *_TRACKED_COLUMNS,
                "valid_from",
                "valid_to",
            )
        )


def account_version_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge account updates into the history table in batches and return its versions."""
    output_dir = output_dir or new_scratch_path(spark, "account-history")
    history = AccountHistory(spark, f"{output_dir}/history")
    updates = read_table(spark, data_dir, "account_updates").select(
        *_CHANGE_COLUMNS, "received_ts"
    )
    backfill(updates, f"{output_dir}/batches", batches, history.merge)
    return history.versions()


def _mark_account_versions(changes: DataFrame) -> DataFrame:
    changes = changes.select(*_CHANGE_COLUMNS)
    partitioner = KeyRangePartitioner(changes, ["account_id"], ["changed_ts"])
    deduplicated = latest_per_key(changes, ["account_id", "changed_ts"], ["change_id"])
    return mark_versions(deduplicated, partitioner, _TRACKED_COLUMNS, is_delete())
