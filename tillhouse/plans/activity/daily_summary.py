"""Incremental daily event summary that handles late-arriving events."""

import json
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.events import normalize_event_type, received_date
from tillhouse.functions.money import sum_amounts
from tillhouse.operators.joins import join_on
from tillhouse.runtime import files
from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.sources.arrivals import DEFAULT_BATCHES, backfill
from tillhouse.sources.dated import DatedTable, Dates
from tillhouse.sources.layout import read_folders
from tillhouse.sources.tables import read_table

_SCHEMAS = {
    "events": (
        "event_id bigint, received_date date, event_date date, kind string, account_id bigint, "
        "amount decimal(12,2)"
    ),
    "accounts": "event_date date, kind string, account_id bigint",
    "totals": (
        "kind string, event_count bigint, account_count bigint, amount_total decimal(38,2), "
        "event_date date"
    ),
}


class DailyActivity:
    """Daily summary in ``<folder>/summary``, updated incrementally by each batch.

    Each batch's directory under ``<folder>/news`` holds its previously unseen ``events``, the
    ``accounts`` that are new for a date and event type, and the cumulative ``totals``. Its commit
    file in ``<folder>/finished`` maps dates to the batches that contain them. Duplicates share
    the original's arrival date, so a batch reads existing event IDs only for its own arrival
    dates. For the event dates it updates, it reads only the accounts.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._summary = DatedTable(
            spark, f"{folder}/summary", _SCHEMAS["totals"], "event_date"
        )

    def load(self, batch_id: int, events: DataFrame) -> None:
        """Ingest a batch of events. Committed batches are skipped; interrupted ones are rerun."""
        committed = sorted(
            map(int, files.list_names(self._spark, f"{self._folder}/finished"))
        )
        if batch_id in committed:
            return
        if committed and batch_id < committed[-1]:
            raise ValueError(f"batch {batch_id} cannot follow batch {committed[-1]}")
        index = {"events": {}, "accounts": {}}
        if committed:
            last_commit_path = f"{self._folder}/finished/{committed[-1]}"
            index = json.loads(files.read_text(self._spark, last_commit_path))

        def write_new_rows(
            df: DataFrame, table: str, key: list[str], dates: Dates
        ) -> DataFrame:
            """Write one row per unseen ``key``. The first key column holds one of ``dates``."""
            index_entries = [index[table].setdefault(str(day), []) for day in dates]
            existing = self._read(table, set().union(*index_entries)).filter(
                _is_in_dates(key[0], dates)
            )
            for batch_ids in index_entries:
                batch_ids.append(batch_id)
            new_rows = join_on(
                df.dropDuplicates(key),
                existing.select(key),
                key,
                "anti",
                null_safe=True,
            )
            return self._write(table, batch_id, new_rows.sortWithinPartitions(key[0]))

        day = F.col("event_ts").cast("date").alias("event_date")
        kind = normalize_event_type().alias("kind")
        events = events.select(
            "event_id", received_date(), day, kind, "account_id", "amount"
        )
        date_pairs = events.select("received_date", "event_date").distinct().collect()
        arrival_dates, event_dates = (
            {pair[i] for pair in date_pairs} for i in range(2)
        )
        events = write_new_rows(
            events, "events", ["received_date", "event_id"], arrival_dates
        )
        accounts = events.select("event_date", "kind", "account_id").dropna(
            subset="account_id"
        )
        accounts = write_new_rows(accounts, "accounts", accounts.columns, event_dates)

        totals = _merge_totals(self._read("totals", committed[-1:]), events, accounts)
        totals = self._write("totals", batch_id, totals)
        self._summary.replace_dates(
            totals.filter(_is_in_dates("event_date", event_dates))
        )
        files.write_text(
            self._spark, f"{self._folder}/finished/{batch_id}", json.dumps(index)
        )

    def summary(self) -> DataFrame:
        """Return event count, distinct account count and total amount per date and event type."""
        return self._summary.read().select(
            "event_date", "kind", "event_count", "account_count", "amount_total"
        )

    def _read(self, table: str, batches: Iterable[int]) -> DataFrame:
        folders = [f"{self._folder}/news/{batch_id}/{table}" for batch_id in batches]
        return read_folders(self._spark, folders, _SCHEMAS[table])

    def _write(self, table: str, batch_id: int, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self._folder}/news/{batch_id}/{table}")
        return self._read(table, [batch_id])


def daily_activity_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Load the event log batch by batch into a daily summary, and return that summary."""
    output_dir = output_dir or new_scratch_path(spark, "daily-activity")
    activity = DailyActivity(spark, output_dir)
    events = read_table(spark, data_dir, "activity_log").select(
        "event_id", "event_ts", "received_ts", "account_id", "event_type", "amount"
    )
    backfill(events, f"{output_dir}/batches", batches, activity.load)
    return activity.summary()


def _is_in_dates(column: str, dates: Dates) -> Column:
    matches_date = F.col(column).isin([day for day in dates if isinstance(day, date)])
    return matches_date | F.col(column).isNull() if None in dates else matches_date


def _merge_totals(
    totals: DataFrame, events: DataFrame, accounts: DataFrame
) -> DataFrame:
    events = events.withColumns(
        {"event_count": F.lit(1), "amount_total": F.col("amount")}
    )
    return (
        totals.unionByName(events, allowMissingColumns=True)
        .unionByName(
            accounts.withColumn("account_count", F.lit(1)), allowMissingColumns=True
        )
        .groupBy("event_date", "kind")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.zeroifnull(F.sum("account_count")).alias("account_count"),
            sum_amounts("amount_total").alias("amount_total"),
        )
    )
