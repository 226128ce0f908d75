"""Text classifiers that suggest the discount and product groups otherwise assigned manually.

Both classifiers use naive Bayes, which trains in one pass. Features are extracted by a SQL stage
inside the pipeline, so a saved model can score any DataFrame with a ``text`` column.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.models.persistence import publish_model
from ordermart.plans.current import read_lines
from ordermart.schemas import COUPONS, PRODUCTS
from ordermart.sources.catalog import read_lookup
from ordermart.workspace import checkpoint

# Titles have no word boundaries, so use character bigrams and trigrams as terms.
TITLE_TERMS = """
    regexp_extract_all(lower(text), r'(?s)(?=(..))') ||
    regexp_extract_all(lower(text), r'(?s)(?=(...))')
"""

# A discount text is a list of promotions. Amounts carry little signal. The first name is the most
# predictive, so it is also added as a separate term with triple weight.
_PROMOTION_NAMES = (
    r"split(trim(regexp_replace(text, r'[:：][^;；]*', '')), r'\s*[;；]\s*')"
)
DISCOUNT_TERMS = f"array_distinct({_PROMOTION_NAMES}) || array_repeat('first:' || {_PROMOTION_NAMES}[0], 3)"


def train_text_classifier(
    train_df: DataFrame, terms_sql: str, num_features: int = 2**15
) -> PipelineModel:
    """Train a model to predict ``known_group`` from ``text``. The model adds ``predicted_group``.

    ``terms_sql`` is a SQL expression for a text's term array, hashed into ``num_features`` buckets.
    """
    weighted_df = checkpoint(
        train_df.groupBy("text", "known_group").agg(expr("count(*) AS weight"))
    )
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {terms_sql} AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
    ]
    label_indexer = StringIndexer(
        inputCol="known_group", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(weighted_df)
    classifier = NaiveBayes(weightCol="weight", smoothing=0.1).fit(
        PipelineModel([*feature_stages, label_indexer]).transform(weighted_df)
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_group", labels=label_indexer.labels
    )
    return PipelineModel([*feature_stages, classifier, label_converter])


def propose_groups(
    train_df: DataFrame, scoring_df: DataFrame, terms_sql: str, model_path: str | None
) -> DataFrame:
    """Train and save a model, then replace ``text`` in ``scoring_df`` with ``predicted_group``."""
    passthrough_df = scoring_df.drop("text")
    if train_df.isEmpty():
        return passthrough_df.selectExpr("*", "string(NULL) AS predicted_group")
    model = publish_model(
        scoring_df.sparkSession, train_text_classifier(train_df, terms_sql), model_path
    )
    return model.transform(scoring_df).select(
        *passthrough_df.columns, "predicted_group"
    )


def propose_discount_groups(
    lines: DataFrame,
    coupons: DataFrame,
    train_before: date,
    model_path: str | None = None,
) -> DataFrame:
    """Train on labelled orders placed before ``train_before``; predict a group for all others."""
    labels = coupons.groupBy("order_id").agg(expr("min(discount_group) AS known_group"))
    orders = lines.groupBy("order_id").agg(
        expr("coalesce(min(discount_detail), '') AS text"),
        expr(
            f"coalesce(date(min(ordered_at)) < DATE '{train_before}', false) AS early"
        ),
    )
    orders = checkpoint(orders.join(labels, "order_id", "left"))
    is_train = expr("early AND known_group IS NOT NULL")
    scoring_df = orders.filter(~is_train).drop("early")
    return propose_groups(
        orders.filter(is_train), scoring_df, DISCOUNT_TERMS, model_path
    )


def propose_product_groups(
    lines: DataFrame, products: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Predict a group for every item, with its ``role``: ``train``, ``test`` or ``new``.

    Labelled items whose id ends in 0 or 5 are held out to monitor accuracy.
    """
    labels = products.groupBy("item_id").agg(expr("min(product_group) AS known_group"))
    role_sql = (
        "CASE WHEN known_group IS NULL THEN 'new' "
        "WHEN right(item_id, 1) IN ('0', '5') THEN 'test' ELSE 'train' END"
    )
    items = checkpoint(
        lines.filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(expr("coalesce(min(item_title), '') AS text"))
        .join(labels, "item_id", "left")
        .selectExpr("item_id", f"{role_sql} AS role", "known_group", "text")
    )
    return propose_groups(
        items.filter("role = 'train'"), items, TITLE_TERMS, model_path
    )


def predict_discount_group(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: date = date(2024, 7, 1),
) -> DataFrame:
    """Predict a discount group for each new or unlabelled order from its discount text."""
    coupons = read_lookup(spark, data_dir, COUPONS)
    return propose_discount_groups(
        read_lines(spark, data_dir), coupons, train_before, output
    )


def predict_product_group(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a product group for each item from its title."""
    products = read_lookup(spark, data_dir, PRODUCTS)
    return propose_product_groups(read_lines(spark, data_dir), products, output)
