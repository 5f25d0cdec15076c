"""Rate vehicle models by pairwise comparison of damage in two-vehicle crashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import labels
from wreckon.operators.joins import skew_join
from wreckon.sources.catalog import Catalog, Source, open_catalog
from wreckon.workspace import drop_materialized, materialize

MAX_ITERATIONS = 1_000
# Step size as a fraction of the full update. 0.5 never overshoots, but larger steps converge faster
# on a well-connected comparison graph, so start high and reduce the step after each overshoot.
FIRST_STEP, STEP_CUT, SAFE_STEP = 0.8, 0.1, 0.5

_MODEL_KEY = ["veh_make_id", "veh_mod_id"]


def model_toughness_ratings(
    spark: SparkSession, source: Source, tolerance: float = 0.005
) -> DataFrame:
    """Return each model's ``duels``, ``wins`` and opponent-adjusted Bradley-Terry ``strength``.

    ``duels`` counts crashes between two different models with different damage levels; the less
    damaged model wins. Each model also gets one pseudo-win and one pseudo-loss against strength 1
    to keep undefeated models' ratings finite. The fit converges when every model's expected wins
    are within a relative `tolerance` of its observed wins.
    """
    matchups = materialize(_count_matchups(open_catalog(spark, source)))
    initial_values = {
        "strength": F.lit(1.0),
        "opponent_strength": F.lit(1.0),
        "move": F.lit(0.0),
    }
    rated_matchups = matchups.withColumns(initial_values)
    step_size = FIRST_STEP
    ascent_streak = 0
    residual = F.col("unexpected_wins") - F.col("unexpected_losses")
    ratings = rated_matchups
    for _ in range(MAX_ITERATIONS):
        previous_ratings = ratings
        ratings = materialize(_compute_residuals(rated_matchups))
        drop_materialized(previous_ratings)
        error, slope = ratings.agg(
            F.max(F.abs(residual) / (F.col("wins") + 1)),
            F.sum(residual * F.col("move")),
        ).first()
        if error is None or error <= tolerance:
            return ratings.select("model.*", "duels", "wins", "strength")
        ascent_streak = ascent_streak + 1 if slope > 0 else 0
        if slope < 0:
            step_size = max(SAFE_STEP, step_size - STEP_CUT)
        updated = _update_strengths(
            ratings,
            step_size,
            momentum=max(0, (ascent_streak - 2) / (ascent_streak + 1)),
        )
        opponents = updated.drop("move").toDF("opponent", "opponent_strength")
        rated_matchups = skew_join(matchups, opponents, ["opponent"])
        rated_matchups = skew_join(
            rated_matchups, updated, ["model"], sized_by=[matchups]
        )
    raise RuntimeError(f"The ratings did not settle in {MAX_ITERATIONS} iterations.")


def _count_matchups(catalog: Catalog) -> DataFrame:
    """Count wins and losses for each observed pair of model and opponent."""
    units = catalog.rows("units", "crash_id", *_MODEL_KEY, "veh_dmag_scl_1_id")
    make_is_known, model_is_known = (
        labels.is_known(name, labels.UNKNOWN_VALUES) for name in _MODEL_KEY
    )
    level = F.when(make_is_known & model_is_known, labels.damage_level())
    crashes = (
        units.filter(F.col("crash_id").isNotNull())
        .select("crash_id", F.struct(*_MODEL_KEY).alias("model"), level.alias("level"))
        .groupBy("crash_id")
        .agg(
            ((F.count("*") == 2) & (F.min("level") < F.max("level"))).alias(
                "is_decided"
            ),
            F.min_by("model", "level").alias("winner"),
            F.max_by("model", "level").alias("loser"),
        )
    )
    comparisons = crashes.filter(
        F.col("is_decided") & (F.col("winner") != F.col("loser"))
    )
    outcomes = comparisons.selectExpr(
        "stack(2, winner, loser, true, loser, winner, false) AS (model, opponent, won)"
    )
    return outcomes.groupBy("model", "opponent").agg(
        F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses")
    )


def _compute_residuals(matchups: DataFrame) -> DataFrame:
    """Compute each model's win and loss residuals under the current strengths."""
    strength = F.col("strength")
    wins = F.col("wins")
    losses = F.col("losses")
    win_prob = strength / (strength + F.col("opponent_strength"))
    baseline_win_prob = strength / (strength + 1)
    return matchups.groupBy("model", "strength", "move").agg(
        F.sum(wins + losses).alias("duels"),
        F.sum(wins).alias("wins"),
        (F.sum(wins * (1 - win_prob)) + 1 - baseline_win_prob).alias("unexpected_wins"),
        (F.sum(losses * win_prob) + baseline_win_prob).alias("unexpected_losses"),
    )


def _update_strengths(
    ratings: DataFrame, step_size: float, momentum: float
) -> DataFrame:
    """Apply one damped fixed-point update, with momentum, to each model's strength.

    Uses Newman's update ("Efficient computation of rankings from pairwise comparisons", 2023).
    Momentum is applied while the previous update remains an ascent direction, which speeds up
    convergence on chains of models that are compared only with their neighbours.
    """
    update = F.log(F.col("unexpected_wins") / F.col("unexpected_losses"))
    delta = step_size * update + momentum * F.col("move")
    strength = F.col("strength") * F.exp(delta)
    return ratings.select("model", strength.alias("strength"), delta.alias("move"))
