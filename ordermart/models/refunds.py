"""Refund prediction for paid order lines, using features available at order time."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ordermart.models.persistence import publish_model
from ordermart.plans.current import read_paid_lines
from ordermart.plans.enrich import attach_deduplicated_products
from ordermart.schemas import PRODUCTS
from ordermart.sources.catalog import read_lookup
from ordermart.workspace import checkpoint

# Strings are hashed as categorical features, so nulls and unseen values need no special handling.
FEATURES = {
    "shop": "shop",
    "product_group": "product_group",
    "in_instalments": "instalments > 0",
    "log_price": "ln(greatest(coalesce(purchase_price, list_price), 1))",
    "markdown": "least(greatest(1 - double(try_divide(purchase_price, list_price)), 0), 1)",
    "log_quantity": "ln(greatest(quantity, 1))",
}


def build_refund_features(paid_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the ``FEATURES`` and ``refunded`` label for each line with an order timestamp."""
    return attach_deduplicated_products(
        paid_lines.filter("ordered_at IS NOT NULL"), products
    ).selectExpr(
        "sub_order_id",
        "ordered_at",
        "refund_amount IS NOT NULL AS refunded",
        *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
    )


def train_refund_model(train_df: DataFrame) -> PipelineModel:
    """Fit a lightly regularised logistic regression to the output of ``build_refund_features``."""
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=2**14
        ),
        LogisticRegression(family="binomial", regParam=0.005, maxIter=50, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(
        train_df.selectExpr("*", "double(refunded) AS label")
    )


def score_refunds(
    paid_lines: DataFrame,
    products: DataFrame,
    train_before: date,
    model_path: str | None = None,
) -> DataFrame:
    """Train on lines ordered before ``train_before`` and score the rest (0.5 if no training data)."""
    features = checkpoint(build_refund_features(paid_lines, products))
    is_train = expr(f"date(ordered_at) < DATE '{train_before}'")
    train_df = features.filter(is_train)
    test_df = features.filter(~is_train)
    probability = lit(0.5)
    if not train_df.isEmpty():
        model = publish_model(
            paid_lines.sparkSession, train_refund_model(train_df), model_path
        )
        test_df = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    return test_df.select(
        "sub_order_id", "refunded", probability.alias("refund_probability")
    )


def predict_refunds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: date = date(2024, 6, 1),
) -> DataFrame:
    """Return refund probability and actual outcome for paid lines from ``train_before`` onward."""
    products = read_lookup(spark, data_dir, PRODUCTS)
    return score_refunds(
        read_paid_lines(spark, data_dir), products, train_before, output
    )
