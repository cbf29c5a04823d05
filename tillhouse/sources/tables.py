"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "activity_log": (
        "event_id bigint, event_ts timestamp_ntz, received_ts timestamp_ntz, account_id bigint, "
        "device_id bigint, event_type string, sku string, amount decimal(12,2), latency_ms int, "
        "payload string"
    ),
    "account_updates": (
        "change_id bigint, account_id bigint, change_type string, changed_ts timestamp_ntz, "
        "received_ts timestamp_ntz, email string, tier string, market string, referrer_id bigint"
    ),
    "checkouts": (
        "checkout_id bigint, order_ref string, account_id bigint, placed_ts timestamp_ntz, "
        "currency string, "
        "basket array<struct<sku: string, quantity: int, unit_price: decimal(12,2)>>, "
        "shipping struct<market: string, express: boolean>, note string, was_returned boolean"
    ),
    "payment_lines": "line_id bigint, file_name string, received_ts timestamp_ntz, raw_line string",
    "products": (
        "sku string, title string, brand string, category_id bigint, list_price decimal(12,2)"
    ),
    "categories": "category_id bigint, parent_id bigint, category_name string",
    "promotions": (
        "promo_id bigint, sku string, starts_ts timestamp_ntz, ends_ts timestamp_ntz, "
        "discount_pct int"
    ),
    "exchange_rates": "currency string, rate_date date, eur_rate decimal(12,6)",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
        "p_retailprice double"
    ),
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, either a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but fail fast if a declared column is missing or mistyped."""
    df = read_table(spark, data_dir, name)
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in df.dtypes
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return df
