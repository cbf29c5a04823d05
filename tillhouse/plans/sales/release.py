"""Pseudonymized order release for external analysts, with k-anonymity on period and market."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.baskets import basket_units
from tillhouse.functions.clock import week_start
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_rows_per_key
from tillhouse.runtime.scratch import ScratchTable, new_scratch_path
from tillhouse.sources.layout import replace_table
from tillhouse.sources.tables import read_table

_GROUP_COLUMNS = ["grain", "period_start", "market"]


class GroupTooSmallError(RuntimeError):
    """Raised before anything is published if a release group has too few distinct accounts."""


def masked_order_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_accounts: int = 5,
    secret: str = "demo",
) -> DataFrame:
    """Publish checkouts with tokenized IDs, in groups of at least ``min_accounts`` accounts.

    Checkouts are grouped by day and market, falling back to week and market, then to month only.
    The table is written to ``<output_dir>/release``. Checkouts that fit no group are suppressed
    and their IDs written to ``<output_dir>/withheld``. Anyone who knows ``secret`` can recover
    the original IDs, so override the default.
    """
    output_dir = output_dir or new_scratch_path(spark, "order-release")
    checkouts = read_table(spark, data_dir, "checkouts").withColumns(
        {"day": F.col("placed_ts").cast("date"), "area": F.col("shipping.market")}
    )
    groups = ScratchTable(_assign_groups(checkouts, min_accounts), "groups").rows
    checkouts_with_group = lookup_join(
        checkouts, groups, ["day", "area"], null_safe=True
    )

    def tokenize_id(column: str) -> Column:
        return F.sha2(
            F.concat(F.lit(f"{secret}:{column}:"), F.col(column).cast("string")), 256
        )

    masked_checkouts = checkouts_with_group.filter(F.col("grain").isNotNull()).select(
        tokenize_id("checkout_id").alias("order_token"),
        tokenize_id("account_id").alias("account_token"),
        *_GROUP_COLUMNS,
        basket_units().alias("units"),
        "was_returned",
    )
    staging_table = ScratchTable(masked_checkouts, "release")
    check_group_sizes(staging_table.rows, min_accounts)
    suppressed_ids = checkouts_with_group.filter(F.col("grain").isNull()).select(
        "checkout_id"
    )
    replace_table(suppressed_ids, f"{output_dir}/withheld")
    release = replace_table(staging_table.rows, f"{output_dir}/release")
    staging_table.discard()
    return release


def check_group_sizes(release: DataFrame, min_accounts: int) -> None:
    """Raise :class:`GroupTooSmallError` if any group has fewer than ``min_accounts`` accounts."""
    group_sizes = release.groupBy(_GROUP_COLUMNS).agg(
        F.count_distinct("account_token").alias("accounts")
    )
    if undersized_group := group_sizes.filter(F.col("accounts") < min_accounts).first():
        raise GroupTooSmallError(str(undersized_group))


def _assign_groups(checkouts: DataFrame, min_accounts: int) -> DataFrame:
    """Map each (``day``, ``area``) to a group, using at most ``min_accounts`` accounts per pair."""
    distinct_accounts = checkouts.select("day", "area", "account_id").distinct()
    nulls_last_order = [F.asc_nulls_last("account_id")]
    capped_accounts = top_rows_per_key(
        distinct_accounts, ["day", "area"], nulls_last_order, min_accounts, "place"
    )
    cells = capped_accounts.groupBy("day", "area").agg(
        F.collect_list("account_id").alias("accounts")
    )
    day, area = F.col("day"), F.col("area")
    grains = {
        "day": (day, area),
        "week": (week_start(day), area),
        "month": (F.trunc(day, "month"), F.lit(None).cast("string")),
    }
    cells = cells.withColumn("group", F.lit(None))
    for grain, (period_start, market) in grains.items():
        group = F.struct(
            F.lit(grain).alias("grain"),
            period_start.alias("period_start"),
            market.alias("market"),
        )
        unassigned_accounts = F.collect_list(
            F.when(F.col("group").isNull(), F.col("accounts"))
        )
        accounts = F.array_distinct(
            F.flatten(unassigned_accounts.over(Window.partitionBy(group)))
        )
        eligible_group = F.when(F.size(accounts) >= min_accounts, group)
        cells = cells.withColumn("group", F.coalesce("group", eligible_group))
    return cells.select("day", "area", "group.*")
