"""Cluster owner ZIP codes by risk profile using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import labels
from wreckon.functions.numbers import is_full_match
from wreckon.schema import FACTOR_COLUMNS
from wreckon.sources.catalog import Source, open_catalog
from wreckon.workspace import checkpoint, run_concurrently

# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 4
# Five-digit ZIP codes give at most 100,000 points. Fixed partitions make seeded runs reproducible.
POINT_PARTITIONS = 2


def zip_risk_segments(
    spark: SparkSession, source: Source, segments: int = 4, min_rows: int = 10
) -> DataFrame:
    """Return each ZIP code's segment and its alcohol, speeding, hit-and-run and uninsured rates."""
    risk_flags = {
        "alcohol_share": labels.has_factor("ALCOHOL"),
        "speed_share": labels.has_factor("SPEED"),
        "hit_and_run_share": F.col("veh_hnr_fl") == "Y",
        "uninsured_share": F.col("fin_resp_type_id") == "NA",
    }
    units = open_catalog(spark, source).rows(
        "units", "ownr_zip", "veh_hnr_fl", "fin_resp_type_id", *FACTOR_COLUMNS
    )
    shares = [
        (F.count_if(flag) / F.count("*")).alias(name)
        for name, flag in risk_flags.items()
    ]
    zip_profiles = checkpoint(
        units.filter(is_full_match("ownr_zip", "[0-9]{5}"))
        .groupBy("ownr_zip")
        .agg(F.count("*").alias("unit_rows"), *shares)
        .filter(F.col("unit_rows") >= min_rows)
        .repartition(POINT_PARTITIONS, "ownr_zip")
        .sortWithinPartitions("ownr_zip")
    )
    k = zip_profiles.select(*risk_flags).distinct().limit(segments).count()
    if k < 2:
        return zip_profiles.withColumn("segment", F.lit(0))

    features_df = VectorAssembler(
        inputCols=list(risk_flags), outputCol="features"
    ).transform(zip_profiles)

    def fit(seed: int) -> KMeansModel:
        # Each initialization step finds a new centre, so k steps suffice even for small datasets.
        estimator = KMeans(
            k=k, initSteps=k, seed=seed, maxIter=100, predictionCol="segment"
        )
        return estimator.fit(features_df)

    models = run_concurrently(spark, fit, range(NUM_INITIALIZATIONS)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
