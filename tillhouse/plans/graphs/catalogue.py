"""Catalogue graph jobs: category tree rollups and PageRank over product views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.events import normalize_event_type
from tillhouse.operators.hierarchies import subtree_totals
from tillhouse.operators.ordered import KeyRangePartitioner
from tillhouse.operators.pagerank import pagerank
from tillhouse.plans.sales.products import extract_sale_lines
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.sources.tables import read_table


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per category, both excluding and including its descendants."""
    category_units = (
        extract_sale_lines(read_table(spark, data_dir, "checkouts"))
        .groupBy("sku")
        .agg(F.sum("quantity").alias("units"))
        .join(read_table(spark, data_dir, "products"), "sku")
        .groupBy("category_id")
        .agg(F.sum("units").alias("own_units"))
    )
    categories = read_table(spark, data_dir, "categories").select(
        "category_id", "parent_id"
    )
    with_units = categories.join(category_units, "category_id", "left").fillna(
        0, ["own_units"]
    )
    tree = ScratchTable(with_units, "category-units").rows
    nodes = tree.select(
        F.col("category_id").alias("node"),
        F.col("parent_id").alias("parent"),
        F.lit(1).cast("bigint").alias("subtree_size"),
        F.col("own_units").alias("subtree_units"),
    )
    totals = subtree_totals(nodes, ["subtree_size", "subtree_units"])
    totals = totals.withColumnRenamed("node", "category_id")
    return tree.drop("parent_id").join(totals, "category_id")


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over transitions between consecutive views on the same device."""
    views = (
        read_table(spark, data_dir, "activity_log")
        .filter(normalize_event_type() == "view")
        .select("device_id", "event_ts", "event_id", "sku")
        .filter("device_id IS NOT NULL AND event_ts IS NOT NULL AND sku IS NOT NULL")
    )
    partitioner = KeyRangePartitioner(views, ["device_id"], ["event_ts", "event_id"])
    transitions = ScratchTable(
        partitioner.scan(views.distinct(), previous={"source": F.col("sku")})
        .groupBy("source", F.col("sku").alias("target"))
        .agg(F.count("*").alias("weight")),
        "product-moves",
    ).rows
    is_edge = F.col("source") != F.col("target")
    products = transitions.groupBy(F.col("target").alias("node")).agg(
        F.sum(F.when(is_edge, F.col("weight")).otherwise(0)).alias("in_weight")
    )
    scores = pagerank(products, transitions.filter(is_edge))
    return products.join(scores, "node").withColumnRenamed("node", "sku")
