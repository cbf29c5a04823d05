"""Purge deleted accounts' events from an archived copy of the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.events import received_date
from tillhouse.operators.joins import flag_matches
from tillhouse.plans.accounts.snapshot import deciding_changes, is_delete
from tillhouse.runtime import files
from tillhouse.runtime.scratch import ScratchTable, new_scratch_path
from tillhouse.sources.dated import DatedTable, Dates
from tillhouse.sources.layout import empty_table, read_folders
from tillhouse.sources.once import write_once
from tillhouse.sources.tables import SCHEMAS, read_table

_EVENTS_SCHEMA = f"{SCHEMAS['activity_log']}, received_date date"
_REMOVALS_SCHEMA = "received_date date, removed_rows bigint, removed_accounts bigint"


class EventArchive:
    """Events partitioned by arrival date in ``<base_dir>/events``, with support for account purges.

    A purge first writes the retained rows to ``<base_dir>/staging`` and records that in its journal
    under ``<base_dir>/purges``. Only then are date partitions overwritten. If it is interrupted,
    the next purge starts by redoing the overwrite, so retained rows are never lost. Rows are copied
    nowhere else, and every purge ends by truncating the staging table, so no deleted row survives
    a successful purge.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._folder = base_dir
        self.events = DatedTable(
            spark, f"{base_dir}/events", _EVENTS_SCHEMA, "received_date"
        )
        self._staging = DatedTable(
            spark, f"{base_dir}/staging", _EVENTS_SCHEMA, "received_date"
        )

    def store(self, events: DataFrame) -> None:
        """Load the archive. Once loaded, further calls are no-ops so purged rows cannot return."""
        dated_events = events.select("*", received_date())
        write_once(dated_events, f"{self._folder}/stored", self.events.replace_all)

    def purge(self, accounts: DataFrame) -> None:
        """Delete rows whose ``account_id`` is in ``accounts``, rewriting only their partitions."""
        self._finish_stopped_purges()
        journal_dir = f"{self._folder}/purges/{len(self._journals())}"
        purge_ids = ScratchTable(
            accounts.select("account_id").distinct(), "erased-accounts"
        )
        _count_removals(self.events.read(), purge_ids.rows).write.parquet(
            f"{journal_dir}/removals"
        )
        if dates := self._dates_of(journal_dir):
            flagged = flag_matches(
                self.events.read(dates), purge_ids.rows, ["account_id"], "erased"
            )
            self._staging.replace_all(flagged.filter("NOT erased").drop("erased"))
            files.write_text(self._spark, f"{journal_dir}/saved")
            self._replace_dates(journal_dir, dates)
        self._staging.replace_all(empty_table(self._spark, _EVENTS_SCHEMA))
        purge_ids.discard()

    def report(self) -> DataFrame:
        """Return retained row counts and all completed purges' removal counts per arrival date."""
        removal_paths = [
            f"{journal_dir}/removals" for journal_dir in self._journals("finished")
        ]
        retained_counts = (
            self.events.read()
            .groupBy("received_date")
            .agg(F.count("*").alias("kept_rows"))
        )
        count_cols = ("kept_rows", "removed_rows", "removed_accounts")
        return (
            read_folders(self._spark, removal_paths, _REMOVALS_SCHEMA)
            .unionByName(retained_counts, allowMissingColumns=True)
            .groupBy("received_date")
            .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in count_cols])
        )

    def _finish_stopped_purges(self) -> None:
        for journal_dir in set(self._journals("saved")) - set(
            self._journals("finished")
        ):
            self._replace_dates(journal_dir, self._dates_of(journal_dir))

    def _replace_dates(self, journal_dir: str, dates: Dates) -> None:
        self.events.copy_dates_from(self._staging, dates)
        files.write_text(self._spark, f"{journal_dir}/finished")

    def _dates_of(self, journal_dir: str) -> Dates:
        return self.events.dates_in(
            read_folders(self._spark, [f"{journal_dir}/removals"], _REMOVALS_SCHEMA)
        )

    def _journals(self, marker: str = "") -> list[str]:
        purges_dir = f"{self._folder}/purges"
        journal_dirs = [
            f"{purges_dir}/{name}" for name in files.list_names(self._spark, purges_dir)
        ]
        return [
            path
            for path in journal_dirs
            if files.exists(self._spark, f"{path}/{marker}")
        ]


def deleted_account_purge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the event log, purge deleted accounts from the archive and return a per-date report.

    An account is deleted if its latest change is a delete. The source data is not modified.
    """
    archive = EventArchive(
        spark, output_dir or new_scratch_path(spark, "account-purge")
    )
    archive.store(read_table(spark, data_dir, "activity_log"))
    changes = read_table(spark, data_dir, "account_updates").select(
        "account_id", "changed_ts", "change_id", "change_type"
    )
    archive.purge(deciding_changes(changes).filter(is_delete()))
    return archive.report()


def _count_removals(events: DataFrame, accounts: DataFrame) -> DataFrame:
    flagged = flag_matches(
        events.select("received_date", "account_id"), accounts, ["account_id"], "erased"
    )
    return (
        flagged.filter("erased")
        .groupBy("received_date")
        .agg(
            F.count("*").alias("removed_rows"),
            F.count_distinct("account_id").alias("removed_accounts"),
        )
    )
