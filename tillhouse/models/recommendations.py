"""Product recommendations from implicit-feedback matrix factorisation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.periods import DEFAULT_CUTOFF, placed_before
from tillhouse.operators.factorisation import factorise
from tillhouse.operators.factors import top_k_unseen_items
from tillhouse.plans.sales.products import extract_sale_lines
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.sources.layout import empty_table
from tillhouse.sources.tables import read_table

# Tuned by validating on the two weeks before the default cutoff and training on earlier weeks.
_ALS_PARAMS = {"rank": 16, "penalty": 1.0, "confidence": 5.0, "sweeps": 3}


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, picks: int = 10
) -> DataFrame:
    """Recommend to each account ``picks`` products that it had not bought before ``cutoff``."""
    checkouts = read_table(spark, data_dir, "checkouts")
    training_df = checkouts.filter(
        placed_before(cutoff) & F.col("account_id").isNotNull()
    )
    return recommend(extract_sale_lines(training_df), picks)


def recommend(purchases: DataFrame, picks: int) -> DataFrame:
    """Return, for each account in ``purchases``, the top ``picks`` SKUs bought only by others.

    Interactions are binary (purchased or not) rather than counts, so that a very active account
    cannot dominate the model. Every account is scored against the whole catalogue.
    """
    user_item_pairs = (
        purchases.select("account_id", "sku").toDF("user", "item").distinct()
    )
    interactions = ScratchTable(user_item_pairs, "bought")
    if not interactions.count:
        return empty_table(
            purchases.sparkSession, "account_id bigint, pick_rank int, sku string"
        )
    top_items = top_k_unseen_items(
        *factorise(interactions.rows, **_ALS_PARAMS), interactions.rows, picks
    )
    return top_items.select("user", "rank", "item").toDF(
        "account_id", "pick_rank", "sku"
    )
