"""Account conversion, retention and activity metrics. Duplicate events do not affect them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import week_start
from tillhouse.functions.events import normalize_event_type, has_account_and_timestamp
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.series import IS_FILLER, forward_fill_days, rolling_distinct
from tillhouse.sources.tables import read_table

_FUNNEL_WINDOW = "INTERVAL 168 HOURS"
_ACTIVE_WINDOW_DAYS = {"active_1d": 1, "active_7d": 7, "active_28d": 28}


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts that view, add to cart and then purchase within a week, by first-view date."""
    events = _read_account_events(spark, data_dir).withColumn(
        "kind", normalize_event_type()
    )
    kind = F.col("kind")
    event_ts = F.col("event_ts")
    entry_ts = F.col("entry_ts")
    entries = (
        events.filter(kind == "view")
        .groupBy("account_id")
        .agg(F.min(event_ts).alias("entry_ts"))
    )
    steps = events.filter(kind.isin("cart", "purchase")).select(
        "account_id", "kind", "event_ts"
    )
    steps_in_window = lookup_join(steps, entries, ["account_id"], "inner").filter(
        (event_ts > entry_ts) & (event_ts <= entry_ts + F.expr(_FUNNEL_WINDOW))
    )
    # A purchase follows the first cart event if and only if the last purchase does.
    journeys = (
        steps_in_window.unionByName(entries, allowMissingColumns=True)
        .groupBy("account_id", "entry_ts")
        .agg(
            F.min(F.when(kind == "cart", event_ts)).alias("first_cart"),
            F.max(F.when(kind == "purchase", event_ts)).alias("last_purchase"),
        )
    )
    return journeys.groupBy(entry_ts.cast("date").alias("entry_date")).agg(
        F.count("*").alias("viewed"),
        F.count("first_cart").alias("carted"),
        F.count_if(F.col("last_purchase") > F.col("first_cart")).alias("purchased"),
    )


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of accounts grouped by their first active week."""
    events = _read_account_events(spark, data_dir).withColumn(
        "week", week_start(F.col("event_ts"))
    )
    # Both windows have one row per week, so partition size is bounded by the number of weeks.
    cohort_activity = (
        events.select("account_id", "week")
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("account_id")))
        .groupBy("cohort_week", "week")
        .count()
        .withColumn(
            "cohort_size", F.max("count").over(Window.partitionBy("cohort_week"))
        )
    )
    last_week = events.select(F.max("week")).scalar()
    active_accounts = F.when(F.col(IS_FILLER), 0).otherwise(F.col("count"))
    return forward_fill_days(
        cohort_activity, ["cohort_week"], "week", last_week, step=7
    ).select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        "cohort_size",
        active_accounts.alias("active_accounts"),
        (active_accounts / F.col("cohort_size")).alias("retention"),
    )


def rolling_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact active account counts for each date and its trailing 7 and 28 days."""
    account_days = _read_account_events(spark, data_dir).select(
        "account_id", F.col("event_ts").cast("date").alias("activity_date")
    )
    return rolling_distinct(
        account_days, "account_id", "activity_date", _ACTIVE_WINDOW_DAYS
    )


def _read_account_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_log").filter(
        has_account_and_timestamp()
    )
