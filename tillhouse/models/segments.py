"""Segment accounts by purchase behaviour using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.baskets import basket_units
from tillhouse.models import convergence
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_table

_FEATURE_COLUMNS = ("checkout_count", "entries_per_checkout", "units_per_entry")
# A single run can converge to a poor local optimum, so keep the best of several seeds.
_SEEDS = (1, 2, 3)
_CENTRE_TOLERANCE = 0.01


def account_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster accounts into ``segments`` groups by purchase frequency, basket size and quantity.

    Features are log-transformed and standardised across all accounts. Training stops when no
    centroid moves by 0.01 standard deviations, and raises if the best model does not converge.
    """
    features = ScratchTable(
        compute_purchase_features(read_table(spark, data_dir, "checkouts")), "habits"
    )
    if not features.count:
        return features.rows.withColumn("segment", F.lit(0))
    stats = features.rows.select(*map(_feature_stats, _FEATURE_COLUMNS)).first()
    scaled_features = F.array(
        *[_standardise_feature(name, stats[name]) for name in _FEATURE_COLUMNS]
    )
    train_df = features.rows.withColumn("features", array_to_vector(scaled_features))

    stopping_criteria = {
        "tol": _CENTRE_TOLERANCE,
        "maxIter": convergence.MAX_ITERATIONS,
    }
    kmeans = partial(KMeans, k=segments, predictionCol="segment", **stopping_criteria)
    models = run_concurrently(
        spark, [partial(kmeans(seed=seed).fit, train_df) for seed in _SEEDS]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    convergence.check_converged("k-means", best_model.summary.numIter)
    return best_model.transform(train_df).drop("features")


def compute_purchase_features(checkouts: DataFrame) -> DataFrame:
    """Compute the checkout count, entries per checkout and units per entry for each account.

    Only basket entries with a positive quantity are counted.
    """
    quantities = F.filter("basket.quantity", lambda quantity: quantity > 0)
    entry_count = F.zeroifnull(F.sum(F.array_size(quantities)))
    return (
        checkouts.filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count("*").alias("checkout_count"),
            (entry_count / F.count("*")).alias("entries_per_checkout"),
            F.zeroifnull(F.try_divide(F.sum(basket_units()), entry_count)).alias(
                "units_per_entry"
            ),
        )
    )


def _feature_stats(habit: str) -> Column:
    log_value = F.log1p(habit)
    return F.struct(
        F.avg(log_value).alias("mean"),
        F.stddev_pop(log_value).alias("deviation"),
        (F.min(log_value) == F.max(log_value)).alias("is_constant"),
    ).alias(habit)


def _standardise_feature(habit: str, stats: Row) -> Column:
    if stats.is_constant:
        return F.lit(0.0)
    return (F.log1p(habit) - stats.mean) / stats.deviation
