"""Supplier scorecard with ABC revenue classification."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, price_in_cents, sum_cents
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import KeyRangePartitioner
from tillhouse.runtime.scratch import ScratchTable, new_scratch_path
from tillhouse.sources.layout import replace_table
from tillhouse.sources.tables import read_table

# Exclusive upper bound per class on the cumulative revenue percentage of higher-ranked suppliers.
_ABC_THRESHOLDS = {"A": 80, "B": 95}


def supplier_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-supplier line, return and customer counts, revenue, mean lead time and ABC class.

    Revenue includes only positive prices, and negative lead times are ignored. Suppliers with
    equal revenue share a class, and those with no revenue are class C. The table is written to
    ``<output_dir>/scorecard``.
    """
    output_dir = output_dir or new_scratch_path(spark, "suppliers")
    orders = read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("l_orderkey"), "o_custkey", "o_orderdate"
    )
    price = F.col("l_extendedprice")
    lead_days = F.date_diff(
        F.col("l_shipdate").cast("date"), F.col("o_orderdate").cast("date")
    )
    metrics = (
        lookup_join(read_table(spark, data_dir, "lineitem"), orders, ["l_orderkey"])
        .withColumn("cents", F.when(price > 0, price_in_cents(price)))
        .groupBy(F.col("l_suppkey").alias("s_suppkey"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("l_returnflag") == "R").alias("returned_count"),
            F.count_distinct("o_custkey").alias("customer_count"),
            sum_cents(F.col("cents")).alias("revenue"),
            F.avg(F.when(lead_days >= 0, lead_days)).alias("mean_lead_days"),
        )
    )
    suppliers = read_table(spark, data_dir, "supplier").select("s_suppkey")
    scorecard = (
        suppliers.join(metrics, "s_suppkey", "left")
        .fillna(0, ["line_count", "returned_count", "customer_count"])
        .withColumn("revenue", F.zeroifnull("revenue").cast(MONEY_TYPE))
    )
    staging_table = ScratchTable(scorecard, "scorecard", revenue=F.sum("revenue"))
    revenue_class = _revenue_class(
        staging_table.rows, staging_table.measures["revenue"]
    )
    classified_df = staging_table.rows.withColumn("revenue_class", revenue_class)
    saved_scorecard = replace_table(classified_df, f"{output_dir}/scorecard")
    staging_table.discard()
    return saved_scorecard


def _revenue_class(scorecard: DataFrame, total_revenue: Decimal | None) -> Column:
    """Build the ABC class column, deriving cutoffs from a running total over distinct revenues."""
    revenue = F.col("revenue")
    positive_revenues = scorecard.filter(revenue > 0).select(
        "revenue", (-revenue).alias("descending")
    )
    revenue_totals = positive_revenues.groupBy("revenue", "descending").agg(
        F.sum(revenue).alias("held")
    )
    running_totals = KeyRangePartitioner(positive_revenues, [], ["descending"]).scan(
        revenue_totals, totals={"so_far": F.col("held")}
    )
    preceding_revenue_x100 = 100 * (F.col("so_far") - F.col("held"))
    cutoff_exprs = (
        F.min(F.when(preceding_revenue_x100 < F.lit(total_revenue) * pct, revenue))
        for pct in _ABC_THRESHOLDS.values()
    )
    class_cutoffs = zip(_ABC_THRESHOLDS, running_totals.agg(*cutoff_exprs).first())
    class_exprs = (
        F.when(revenue >= F.lit(cutoff), name) for name, cutoff in class_cutoffs
    )
    return F.coalesce(*class_exprs, F.lit("C"))
