"""Account graph jobs: identity resolution by shared device, and referral chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.hierarchies import find_roots
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.sources.tables import read_table


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected directly or transitively by shared devices.

    The group ID is its minimum account ID. Each account is linked only to the minimum account ID
    on each of its devices, which gives the same connected components as linking every pair.
    """
    events = read_table(spark, data_dir, "activity_log").filter(
        F.col("account_id").isNotNull()
    )
    account_devices = ScratchTable(
        events.select("account_id", "device_id").distinct(), "device-uses"
    ).rows
    with_device = account_devices.filter(F.col("device_id").isNotNull())
    min_accounts = with_device.groupBy("device_id").agg(
        F.min("account_id").alias("least_user")
    )
    edges = (
        lookup_join(with_device, min_accounts, ["device_id"], "inner")
        .filter(F.col("account_id") != F.col("least_user"))
        .select("account_id", "least_user")
    )
    labels = connected_components(edges).withColumnRenamed("node", "account_id")
    groups = labels.groupBy("component").agg(
        F.min("account_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        account_devices.select("account_id")
        .distinct()
        .join(lookup_join(labels, groups, ["component"]), "account_id", "left")
        .select(
            "account_id",
            F.coalesce("group_id", "account_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each account's referral chain and flag chains that lead to a cycle.

    An account's referrer is the latest non-null ``referrer_id`` in its updates.
    """
    sort_key = F.when(
        F.col("referrer_id").isNotNull(), F.struct("changed_ts", "change_id")
    )
    referrers = (
        read_table(spark, data_dir, "account_updates")
        .groupBy(F.col("account_id").alias("node"))
        .agg(F.max_by("referrer_id", sort_key).alias("parent"))
    )
    return find_roots(referrers).select(
        F.col("node").alias("account_id"),
        F.col("root").alias("root_id"),
        "depth",
        F.col("root").isNull().alias("loops"),
    )
