"""Order return probability from a logistic regression on order features and account history."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models import convergence
from tillhouse.models.periods import DEFAULT_CUTOFF, placed_before
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import KeyRangePartitioner
from tillhouse.runtime.scratch import ScratchTable, new_scratch_path
from tillhouse.sources.tables import read_table

# Basket sizes and prices are thermometer-encoded on a log2 scale, so that nearby values share most
# of their weights. ``record`` is the account's return rate minus the shop-wide rate, smoothed by
# adding pseudo-orders at the shop-wide rate.
_FEATURES_SQL = """
SELECT *, concat(
    array(
        concat_ws('=', 'market', shipping.market),
        concat_ws('=', 'express', string(shipping.express)),
        concat_ws('=', 'currency', upper(trim(currency)))
    ),
    transform(sequence(0, int(log2(greatest(entry_count, 1)))), step -> 'entries>' || step),
    transform(sequence(0, int(log2(greatest(top_price, 1)))), step -> 'price>' || step),
    transform(brands, brand -> 'brand=' || brand)
) AS traits,
zeroifnull(
    (earlier_returns - {share}D * earlier_orders) / (earlier_orders + {average_orders})
) AS record
FROM __THIS__
"""
_ACCOUNT_HISTORY_SCHEMA = (
    "account_id bigint, earlier_orders bigint, earlier_returns bigint"
)
_SMOOTHING_ORDERS = 5
# Keep only the most frequent features: each iteration solves a dense system with a row per feature.
_MAX_FEATURES = 4000
# Variance of the Gaussian prior that shrinks weights towards 0, limiting the effect of rare features.
_PRIOR_VARIANCE = 0.1
# The fit converges when every weight changes by less than this in one iteration.
_WEIGHT_TOLERANCE = 1e-4
_DEFAULT_PROBABILITY = 0.5


def return_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train the return model on orders before ``cutoff`` and score the later ones.

    The model is saved to ``<output_dir>/model``, and scoring uses the saved copy.
    If there are no labelled training orders, every order gets a probability of 0.5.
    """
    output_dir = output_dir or new_scratch_path(spark, "return-risk")
    checkouts = read_table(spark, data_dir, "checkouts")
    products = read_table(spark, data_dir, "products")
    labelled_df = checkouts.filter(
        placed_before(cutoff) & F.col("was_returned").isNotNull()
    )
    train_return_model(labelled_df, products, f"{output_dir}/model")
    scoring_df = checkouts.filter(~placed_before(cutoff))
    return score_return_risk(scoring_df, products, f"{output_dir}/model")


def train_return_model(
    labelled_df: DataFrame, products: DataFrame, model_path: str
) -> PipelineModel:
    """Fit the model on labelled checkouts and save it with each account's order and return counts.

    Each training order uses only its account's prior history, as it would at scoring time.

    Raises:
        NotConvergedError: if the fit does not meet its tolerance.
    """
    label = F.col("was_returned").cast("bigint")
    has_account = F.col("account_id").isNotNull().cast("bigint")
    increments = {"earlier_orders": has_account, "earlier_returns": has_account * label}
    partitioner = KeyRangePartitioner(
        labelled_df, ["account_id"], ["placed_ts", "checkout_id"]
    )
    features_df = partitioner.scan(
        _build_order_features(labelled_df, products), totals=increments
    ).withColumns(
        {
            "label": label,
            **{name: F.col(name) - increment for name, increment in increments.items()},
        }
    )
    training = ScratchTable(features_df, "return-training", share=F.avg("label"))
    model = _fit(training)
    model.write().overwrite().save(f"{model_path}/pipeline")
    totals = (F.sum(increment).alias(name) for name, increment in increments.items())
    training.rows.groupBy("account_id").agg(*totals).write.parquet(
        f"{model_path}/records", "overwrite"
    )
    training.discard()
    return model


def score_return_risk(
    checkouts: DataFrame, products: DataFrame, model_path: str
) -> DataFrame:
    """Predict each checkout's ``return_probability`` with the model saved at ``model_path``."""
    account_history = checkouts.sparkSession.read.schema(
        _ACCOUNT_HISTORY_SCHEMA
    ).parquet(f"{model_path}/records")
    features_df = _build_order_features(checkouts, products)
    features_df = lookup_join(
        features_df, account_history, ["account_id"], keys_from=checkouts
    )
    predictions = PipelineModel.load(f"{model_path}/pipeline").transform(features_df)
    return predictions.select("checkout_id", "return_probability", "was_returned")


def _fit(training: ScratchTable) -> PipelineModel:
    """Fit the pipeline using Newton's method, which needs only a few passes over the orders."""
    return_rate = training.measures["share"] if training.count else _DEFAULT_PROBABILITY
    if not training.count or return_rate in (0, 1):
        constant_sql = f"SELECT *, {return_rate}D AS return_probability FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=constant_sql)])
    regression = GeneralizedLinearRegression(
        family="binomial",
        predictionCol="return_probability",
        # MLlib scales the penalty by the sum of the label variances.
        regParam=1
        / (_PRIOR_VARIANCE * training.count * return_rate * (1 - return_rate)),
        tol=_WEIGHT_TOLERANCE,
        maxIter=convergence.MAX_ITERATIONS,
    )
    stages = [
        SQLTransformer(
            statement=_FEATURES_SQL.format(
                share=return_rate, average_orders=_SMOOTHING_ORDERS
            )
        ),
        CountVectorizer(inputCol="traits", outputCol="flags", vocabSize=_MAX_FEATURES),
        VectorAssembler(inputCols=["flags", "record"], outputCol="features"),
    ]
    preprocessor = Pipeline(stages=stages).fit(training.rows)
    examples = ScratchTable(
        preprocessor.transform(training.rows).select("label", "features"), "fit"
    )
    regression_model = regression.fit(examples.rows)
    convergence.check_converged(
        "the return model", regression_model.summary.numIterations
    )
    examples.discard()
    return PipelineModel([*preprocessor.stages, regression_model])


def _build_order_features(checkouts: DataFrame, products: DataFrame) -> DataFrame:
    """Join baskets to the catalogue and aggregate size, brands and maximum list price per checkout."""
    checkout_cols = [
        "checkout_id",
        "account_id",
        "placed_ts",
        "currency",
        "shipping",
        "was_returned",
    ]
    line_items = checkouts.select(
        *checkout_cols, F.explode_outer("basket.sku").alias("sku")
    )
    return (
        lookup_join(line_items, products.select("sku", "brand", "list_price"), ["sku"])
        .groupBy(*checkout_cols)
        .agg(
            F.count("*").alias("entry_count"),
            F.collect_set("brand").alias("brands"),
            F.max("list_price").alias("top_price"),
        )
    )
