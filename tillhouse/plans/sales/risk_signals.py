"""Point-in-time risk signals describing an account's recent activity at each checkout.

Checkouts are not joined to events. An event counts from the later of its event time and arrival
time until it expires from a window, so it emits one delta on entry and one on expiry. The signals
are running totals of those deltas, evaluated at each checkout's timestamp.
"""

from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import epoch_micros
from tillhouse.functions.events import normalize_event_type, has_account_and_timestamp
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.operators.ordered import KeyRangePartitioner
from tillhouse.runtime.scratch import ScratchTable, new_scratch_path
from tillhouse.sources.layout import replace_table
from tillhouse.sources.tables import read_table

_DAY_MICROS = 86_400_000_000
_TOTAL_COLUMNS = "events_24h", "devices_7d", "spend_28d", "earlier_checkouts"
_WINDOW_DAYS = {"events_24h": 1, "spend_28d": 28}


def checkout_risk_signals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the account's point-in-time event count, device count and spend for each checkout.

    Only events that occurred and arrived strictly before the checkout count. Window starts are
    inclusive. ``idle_micros`` is the time since the latest such event. The table is written to
    ``<output_dir>/signals``.
    """
    output_dir = output_dir or new_scratch_path(spark, "risk-signals")
    checkouts = read_table(spark, data_dir, "checkouts").select(
        "checkout_id", "account_id", epoch_micros(F.col("placed_ts")).alias("time")
    )
    events = _store_deduplicated_events(read_table(spark, data_dir, "activity_log"))
    timeline_parts = [
        _arrival_deltas(events.rows),
        _distinct_device_deltas(events),
        _checkout_probes_and_deltas(checkouts),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), timeline_parts
    )
    # Checkouts sort before deltas on timestamp ties, so a delta only affects later checkouts.
    is_change = F.col("checkout_id").isNull().alias("is_change")
    timeline = events.replaced_by(
        combined_df.select(*checkouts.columns, is_change, "happened", *_TOTAL_COLUMNS)
    )
    # Expiry deltas derive from arrival deltas, so they are computed on read and not materialized.
    full_timeline = _with_expiry_deltas(timeline.rows)
    running_totals = KeyRangePartitioner(
        full_timeline, ["account_id"], ["time", "is_change"], timeline.count
    ).scan(
        full_timeline,
        totals={name: F.col(name) for name in _TOTAL_COLUMNS},
        maxima={"latest": F.col("happened")},
    )
    idle_micros = (F.col("time") - F.col("latest")).alias("idle_micros")
    signals = running_totals.filter(~F.col("is_change")).select(
        "checkout_id", "account_id", *_TOTAL_COLUMNS, idle_micros
    )
    signals = signals.withColumn("spend_28d", F.col("spend_28d").cast(MONEY_TYPE))
    saved_signals = replace_table(signals, f"{output_dir}/signals")
    timeline.discard()
    return saved_signals


def _store_deduplicated_events(activity_log: DataFrame) -> ScratchTable:
    events = activity_log.filter(has_account_and_timestamp()).select(
        "event_id",
        "account_id",
        "device_id",
        epoch_micros(F.col("event_ts")).alias("happened"),
        epoch_micros(F.greatest("event_ts", "received_ts")).alias("known"),
        F.when(normalize_event_type() == "purchase", F.col("amount")).alias("spend"),
    )
    return ScratchTable(events.distinct().drop("event_id"), "timeline")


def _expiry_time(window_days: Column | int) -> Column:
    return F.col("happened") + window_days * _DAY_MICROS


def _arrival_deltas(events: DataFrame) -> DataFrame:
    """Return one row per event, with a delta for each window that has not expired on arrival.

    Events that arrive too late for every window are kept, as they can still be the latest event.
    """
    increments = {"events_24h": F.lit(1), "spend_28d": F.col("spend")}
    deltas = [
        F.when(F.col("known") < _expiry_time(days), increments[name]).alias(name)
        for name, days in _WINDOW_DAYS.items()
    ]
    return events.select(
        "account_id", F.col("known").alias("time"), "happened", *deltas
    )


def _with_expiry_deltas(timeline: DataFrame) -> DataFrame:
    """Keep each row (age 0) and add a negated delta at expiry for each window it contributed to."""
    expiry_ages = [
        F.when(F.col(name).isNotNull(), days) for name, days in _WINDOW_DAYS.items()
    ]
    exploded_df = timeline.withColumn(
        "age", F.explode(F.array(F.lit(0), *expiry_ages))
    ).dropna(subset="age")
    age = F.col("age")
    signed_deltas = {
        name: F.when(age == 0, F.col(name)).when(age == days, -F.col(name))
        for name, days in _WINDOW_DAYS.items()
    }
    effective_time = F.when(age == 0, F.col("time")).otherwise(_expiry_time(age))
    event_time = F.when(age == 0, F.col("happened"))
    return exploded_df.withColumns(
        {"time": effective_time, "happened": event_time} | signed_deltas
    ).drop("age")


def _checkout_probes_and_deltas(checkouts: DataFrame) -> DataFrame:
    """Emit a probe row for reading each checkout's signals and a delta for the checkout count."""
    is_delta = F.col("counts")
    is_complete = reduce(and_, map(F.isnotnull, checkouts.columns))
    exploded_df = checkouts.withColumn("counts", F.explode(F.lit([False, True])))
    return exploded_df.filter(~is_delta | is_complete).select(
        F.when(~is_delta, F.col("checkout_id")).alias("checkout_id"),
        "account_id",
        "time",
        F.when(is_delta, 1).alias("earlier_checkouts"),
    )


def _window_deltas(events: DataFrame, window_days: int) -> DataFrame:
    """Emit ``sign`` 1 on window entry and -1 on exit for each event that arrives before expiry."""
    expiry_time = _expiry_time(window_days)
    deltas = events.filter(F.col("known") < expiry_time).withColumn(
        "sign", F.explode(F.lit([1, -1]))
    )
    return deltas.withColumn(
        "time", F.when(F.col("sign") > 0, F.col("known")).otherwise(expiry_time)
    )


def _distinct_device_deltas(events: ScratchTable) -> DataFrame:
    """Emit a delta whenever a device's event count in the window rises from or falls to 0."""
    device_deltas = _window_deltas(events.rows.dropna(subset="device_id"), 7)
    partitioner = KeyRangePartitioner(
        device_deltas, ["account_id", "device_id"], ["time"], 2 * events.count
    )
    running_counts = partitioner.scan(device_deltas, totals={"uses": F.col("sign")})
    is_transition = (F.col("uses") == 0) | (F.col("uses") == F.col("sign"))
    return running_counts.filter(is_transition).select(
        "account_id", "time", F.col("sign").alias("devices_7d")
    )
