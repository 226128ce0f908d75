"""Clustering affiliates by volume, deal size and claim rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit

from ordermart.functions.values import safe_divide
from ordermart.plans.current import net_commissions
from ordermart.sources.tables import save_table
from ordermart.workspace import checkpoint

FEATURES = {
    "volume": "ln(1 + deals)",
    "deal_size": "ln(1 + greatest(mean_amount, 0))",
    "claims": "claim_rate",
}


def build_affiliate_profiles(deals: DataFrame) -> DataFrame:
    """Compute each affiliate's deal count, mean net deal amount and claim rate."""
    return deals.groupBy("affiliate").agg(
        expr("count(*) AS deals"),
        safe_divide("sum(net_deal_amount)", "count(*)").alias("mean_amount"),
        safe_divide("count_if(has_claim)", "count(*)").alias("claim_rate"),
    )


def assign_segments(profiles: DataFrame, segments: int, seed: int = 1) -> DataFrame:
    """Add the standardised ``FEATURES`` and a zero-based k-means cluster ID, ``segment``."""
    profiles = checkpoint(
        profiles.withColumns({name: expr(sql) for name, sql in FEATURES.items()})
    )
    stats = profiles.agg(
        expr("count(*) AS affiliates"),
        *(
            expr(
                f"array(avg({name}), IF(max({name}) > min({name}), stddev_pop({name}), 0))"
            )
            for name in FEATURES
        ),
    ).first()
    scaled = profiles.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, stats[1:])
        }
    )
    if stats.affiliates < 2:
        return scaled.withColumn("segment", lit(0))
    points = scaled.withColumn("features", array_to_vector(array(*FEATURES)))
    model = KMeans(
        k=segments, seed=seed, maxIter=40, tol=1e-2, predictionCol="segment"
    ).fit(points)
    return model.transform(points).drop("features")


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Compute each segment's size and centroid, in both standardised features and raw metrics."""
    metrics = (*FEATURES, "deals", "mean_amount", "claim_rate")
    return segmented.groupBy("segment").agg(
        expr("count(*) AS affiliates"),
        *(expr(f"avg({name}) AS {name}") for name in metrics),
    )


def segment_affiliates(
    spark: SparkSession, data_dir: str, output: str | None = None, segments: int = 5
) -> DataFrame:
    """Return each affiliate's segment for tiering, and write the centroids to ``output``."""
    segmented = assign_segments(
        build_affiliate_profiles(net_commissions(spark, data_dir)), segments
    )
    save_table(segment_centres(segmented), output, "segment-centres")
    return segmented.drop(*FEATURES)
