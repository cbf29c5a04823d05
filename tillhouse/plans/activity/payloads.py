"""Jobs that parse and analyze JSON event payloads.

Each job parses before deduplicating, so only the extracted fields are shuffled rather than the
raw payloads, which can be large.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import hour_start, week_start
from tillhouse.functions.evaluation import evaluate_once
from tillhouse.functions.events import normalize_event_type
from tillhouse.functions.json_objects import (
    array_length,
    as_int,
    as_object,
    as_string,
    json_members,
    parse_json_object,
    get_json_member,
)
from tillhouse.functions.text import normalize_search_term
from tillhouse.operators.ranking import top_rows_per_key
from tillhouse.runtime.sizes import repartition_small_input
from tillhouse.sources.tables import read_table


def payload_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's payload into typed columns and flag it as ok, missing or invalid.

    A type mismatch sets only the affected column to null.
    """
    events = read_table(spark, data_dir, "activity_log").select(
        "event_id", "event_ts", "payload"
    )
    payload = F.col("payload")
    parsed = F.col("parsed")
    state = (
        F.when(payload.isNull() | (payload == ""), "missing")
        .when(parsed.isNull(), "invalid")
        .otherwise("ok")
    )
    keys = ["channel", "client", "q", "qty", "tags"]
    return (
        repartition_small_input(events)
        .withColumn("parsed", evaluate_once(parse_json_object(payload, keys)))
        .select(
            "event_id",
            hour_start(F.col("event_ts")).alias("event_hour"),
            state.alias("payload_state"),
            F.lower(as_string(get_json_member(parsed, "channel"))).alias("channel"),
            as_string(
                get_json_member(
                    as_object(get_json_member(parsed, "client"), ["os"]), "os"
                )
            ).alias("client_os"),
            as_string(get_json_member(parsed, "q")).alias("search_text"),
            as_int(get_json_member(parsed, "qty")).alias("qty"),
            array_length(get_json_member(parsed, "tags")).alias("tag_count"),
        )
        .distinct()
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level payload keys per event type, with counts and first and last seen times.

    A key with a recent ``first_seen`` or an old ``last_seen`` indicates schema drift in the app.
    """
    events = read_table(spark, data_dir, "activity_log").select(
        "event_id", "received_ts", "event_type", "payload"
    )
    keys = F.transform(
        json_members(F.col("payload")),
        lambda entry: F.struct(
            entry["key"].alias("payload_key"), entry["value"].isNull().alias("is_null")
        ),
    )
    return (
        repartition_small_input(events)
        .select(
            "event_id", "received_ts", "event_type", evaluate_once(keys).alias("keys")
        )
        .distinct()
        .withColumn("kind", normalize_event_type())
        .select("kind", "received_ts", F.inline("keys"))
        .groupBy("kind", "payload_key")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if("is_null").alias("null_count"),
            F.min("received_ts").alias("first_seen"),
            F.max("received_ts").alias("last_seen"),
        )
    )


def top_search_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` search terms per week, ignoring case and extra whitespace."""
    searches = (
        read_table(spark, data_dir, "activity_log")
        .filter((normalize_event_type() == "search") & F.col("event_ts").isNotNull())
        .select(
            "event_id", week_start(F.col("event_ts")).alias("week_start"), "payload"
        )
    )
    raw_query = get_json_member(parse_json_object(F.col("payload"), ["q"]), "q")
    counts = (
        searches.select(
            "event_id", "week_start", evaluate_once(raw_query).alias("typed")
        )
        .withColumn("term", normalize_search_term(as_string(F.col("typed"))))
        .filter(F.col("term") != "")
        .groupBy("week_start", "term")
        .agg(F.count_distinct("event_id").alias("search_count"))
    )
    order = [F.desc("search_count"), F.asc("term")]
    top_terms = top_rows_per_key(counts, ["week_start"], order, k, "term_rank")
    return top_terms.select("week_start", "term_rank", "term", "search_count")
