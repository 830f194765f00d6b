"""Predict an order's return probability with logistic regression on features known at order time."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import domains
from tillhouse.functions.parsing import is_finite
from tillhouse.operators.grouping import drop_copies
from tillhouse.operators.joins import star_join
from tillhouse.sinks.replace import require_safe_to_overwrite
from tillhouse.workspace import generate_unique_folder_path, materialize

SCORING_START = date(2025, 1, 1)

_CATEGORICAL_FEATURES = ("channel", "payment_method", "region", "category")

# The expected range and number of quantization steps for each numeric feature.
_NUMERIC_FEATURES = {
    "quantity": (domains.QUANTITY_RANGE, 4),
    "unit_price": (domains.UNIT_PRICE_RANGE, 10),
    "discount_pct": (domains.DISCOUNT_RANGE, 6),
}

_FEATURE_COLUMNS = [*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES]
_HASH_BUCKETS = 2**12
_REGULARIZATION = 1e-3


def get_labelled_orders(orders: DataFrame) -> DataFrame:
    """Return deduplicated completed or returned orders that have a date, labelled with ``was_returned``."""
    is_eligible = F.col("order_date").isNotNull() & F.col("status").isin(
        domains.COMPLETED, domains.RETURNED
    )
    deduplicated = drop_copies(orders.filter(is_eligible), "order_id")
    return deduplicated.withColumn("was_returned", F.col("status") == domains.RETURNED)


def fit_return_model(labelled_orders: DataFrame, products: DataFrame) -> PipelineModel:
    """Fit the model to the output of ``get_labelled_orders``.

    All features are categorical or quantized, so orders with the same features and label aggregate into one
    weighted example. Optimizer iterations then cost the same for a trillion orders as for a million.
    """
    examples = (
        _with_features(labelled_orders, products)
        .groupBy(*_FEATURE_COLUMNS, F.col("was_returned").cast("double").alias("label"))
        .agg(F.count("*").cast("double").alias("weight"))
    )
    # A pseudocount of 0.5 per class keeps the fit well defined when either or both classes are absent.
    prior = labelled_orders.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"), F.lit(0.5).alias("weight")
    )
    stages = [
        FeatureHasher(
            inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=_HASH_BUCKETS
        ),
        LogisticRegression(
            weightCol="weight", regParam=_REGULARIZATION, family="binomial", tol=1e-4
        ),
    ]
    training_df = materialize(
        examples.unionByName(prior, allowMissingColumns=True), "examples"
    )
    # A newly fitted model references the session in its training summary, and a session that has ever observed
    # metrics cannot be serialized to the executors. Saving and reloading the model drops that summary.
    model_path = generate_unique_folder_path(
        labelled_orders.sparkSession, "fitted_model"
    )
    Pipeline(stages=stages).fit(training_df).save(model_path)
    return load_return_model(model_path)


def save_return_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a fitted model to ``path``, overwriting any existing model."""
    require_safe_to_overwrite(spark, path, own_entries=("metadata", "stages"))
    model.write().overwrite().save(path)


def load_return_model(path: str) -> PipelineModel:
    """Load a saved model for use with ``score_orders``."""
    return PipelineModel.load(path)


def score_orders(
    model: PipelineModel, orders: DataFrame, products: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return ``order_id``, ``extra_cols`` and ``return_probability``, even for invalid or missing features."""
    scored = model.transform(_with_features(orders, products))
    return scored.select(
        "order_id",
        *extra_cols,
        vector_to_array(F.col("probability"))[1].alias("return_probability")
    )


def _with_features(orders: DataFrame, products: DataFrame) -> DataFrame:
    dimensions = {"product_id": products.select("product_id", "category")}
    joined = star_join(orders, dimensions, spread_by="order_id", how="left")
    return joined.withColumns(
        {
            name: _quantize(F.col(name), *scale)
            for name, scale in _NUMERIC_FEATURES.items()
        }
    )


def _quantize(value: Column, expected_range: tuple[float, float], steps: int) -> Column:
    """Clip ``value`` to ``expected_range``, scale to [-0.5, 0.5] and round to a step. Return null if not finite."""
    low, high = expected_range
    scaled = F.greatest(
        F.least((value.cast("double") - low) / (high - low), F.lit(1.0)), F.lit(0.0)
    )
    return F.when(is_finite(value.cast("double")), F.rint(scaled * steps) / steps - 0.5)
