"""Predict a vehicle's body style from its make, model and unit type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import labels
from wreckon.models.holdout import is_held_out
from wreckon.operators.joins import skew_join
from wreckon.schema import UNIT_KEY
from wreckon.sources.catalog import Source, open_catalog
from wreckon.workspace import materialize

STYLE = "veh_body_styl_id"

# Vote weight for each context (a subset of the feature columns).
CONTEXT_WEIGHTS = {
    ("veh_make_id", "veh_mod_id", "unit_desc_id"): 1.0,
    ("veh_make_id", "veh_mod_id"): 1.0,
    ("veh_mod_id",): 1e-2,
    ("veh_make_id", "unit_desc_id"): 1e-3,
    ("unit_desc_id",): 1e-4,
    (): 1e-5,
}

_FEATURE_COLUMNS = ["veh_make_id", "veh_mod_id", "unit_desc_id"]


def impute_body_style(spark: SparkSession, source: Source) -> DataFrame:
    """Return every unit record with a ``predicted_style`` for imputing missing body styles.

    Each context votes for its most frequent training style, weighted by confidence. Specific
    contexts outweigh general ones, which act as a fallback for unseen vehicles.
    """
    units = open_catalog(spark, source).rows(
        "units", *UNIT_KEY, *_FEATURE_COLUMNS, STYLE
    )
    units = materialize(units.withColumn("held_out", is_held_out()))
    units = units.withColumn("vehicle", F.struct(*_FEATURE_COLUMNS))
    is_training = ~F.col("held_out") & labels.is_known(STYLE, labels.SENTINELS)
    # Training uses only these counts. A null style marks rows that only need a prediction.
    style_counts = units.groupBy(
        "vehicle", F.when(is_training, F.col(STYLE)).alias("style")
    ).count()
    predictions = materialize(_predict(materialize(style_counts)))
    return skew_join(units, predictions, ["vehicle"], "left").select(
        *UNIT_KEY, "veh_make_id", "veh_mod_id", STYLE, "held_out", "predicted_style"
    )


def _predict(style_counts: DataFrame) -> DataFrame:
    contexts = [
        F.struct(
            F.lit(weight).alias("weight"),
            F.array(F.lit(",".join(columns)), *(f"vehicle.{c}" for c in columns)).alias(
                "context"
            ),
        )
        for columns, weight in CONTEXT_WEIGHTS.items()
    ]
    context_counts = style_counts.select("*", F.inline(F.array(*contexts)))
    confidence = F.max("rows") / (F.sum("rows") + 1)
    votes = (
        context_counts.filter(F.col("style").isNotNull())
        .groupBy("context", "style")
        .agg(F.sum("count").alias("rows"))
        .groupBy("context")
        .agg(_best_style("rows").alias("style"), confidence.alias("share"))
    )
    vehicle_contexts = context_counts.select("vehicle", "context", "weight").distinct()
    return (
        skew_join(vehicle_contexts, votes, ["context"])
        .groupBy("vehicle", "style")
        .agg(
            F.sum((F.col("weight") * F.col("share")).cast("decimal(18, 15)")).alias(
                "score"
            )
        )
        .groupBy("vehicle")
        .agg(_best_style("score").alias("predicted_style"))
    )


def _best_style(score_column: str) -> Column:
    return F.min_by("style", F.struct(-F.col(score_column), "style"))
