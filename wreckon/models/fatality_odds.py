"""Estimate adjusted odds ratios for driver fatality risk factors."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import labels
from wreckon.functions.aggregates import any_true
from wreckon.operators.frames import create_literal_df
from wreckon.operators.units import group_by_unit
from wreckon.schema import UNIT_KEY
from wreckon.sources.catalog import Catalog, Source, open_catalog

FEATURES = [
    "damage_level",
    "motorcycle",
    "alcohol",
    "unrestrained",
    "no_airbag",
    "male",
]

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-10


def fatality_odds_ratios(
    spark: SparkSession, source: Source, ridge: float = 1.0
) -> DataFrame:
    """Return odds ratios from a logistic regression of driver fatalities.

    The result is empty unless both outcomes occur. The damage level and five flags give at most
    320 covariate patterns. Spark counts drivers and deaths per pattern in one pass, and those
    counts are sufficient statistics for the fit.
    """
    pattern_counts = np.array(
        _count_covariate_patterns(open_catalog(spark, source)).collect(), dtype=float
    )
    *predictors, drivers, deaths = pattern_counts.reshape(-1, len(FEATURES) + 2).T
    rows = []
    if 0 < deaths.sum() < drivers.sum():
        design_matrix = np.column_stack([np.ones_like(drivers), *predictors])
        odds_ratios = np.exp(_fit_logistic(design_matrix, drivers, deaths, ridge))
        rows = [
            (*term, int(drivers.sum()))
            for term in zip(["intercept", *FEATURES], odds_ratios)
        ]
    return create_literal_df(
        spark, rows, "term string, odds_ratio double, observations long"
    )


def _count_covariate_patterns(catalog: Catalog) -> DataFrame:
    vehicles = group_by_unit(catalog.raw("units")).agg(
        F.max(labels.damage_level()).alias("damage_level"),
        any_true(labels.is_two_wheeler()).alias("motorcycle"),
        any_true(labels.has_factor("ALCOHOL")).alias("alcohol"),
    )
    person_columns = [
        "prsn_type_id",
        "prsn_rest_id",
        "prsn_airbag_id",
        "prsn_gndr_id",
        "death_cnt",
    ]
    drivers = (
        catalog.rows("persons", *UNIT_KEY, *person_columns)
        .filter(labels.is_any_driver())
        .groupBy(
            *UNIT_KEY,
            F.col("prsn_rest_id").eqNullSafe("NONE").alias("unrestrained"),
            F.col("prsn_airbag_id").eqNullSafe("NOT DEPLOYED").alias("no_airbag"),
            F.col("prsn_gndr_id").eqNullSafe("MALE").alias("male"),
        )
        .agg(
            F.count("*").alias("drivers"),
            F.count_if(labels.was_killed()).alias("deaths"),
        )
    )
    return (
        drivers.join(vehicles.dropna(), UNIT_KEY)
        .groupBy(*FEATURES)
        .sum("drivers", "deaths")
    )


def _fit_logistic(
    design_matrix: np.ndarray, trials: np.ndarray, successes: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimize log loss + `ridge` / 2 * ||w||^2 by Newton's method (intercept unpenalized)."""
    penalty = np.full(design_matrix.shape[1], float(ridge))
    penalty[0] = 0
    weights = np.zeros_like(penalty)
    weights[0] = np.log(successes.sum() / (trials - successes).sum())
    for _ in range(_MAX_ITERATIONS):
        prob = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = design_matrix.T @ (trials * prob - successes) + penalty * weights
        hessian = (
            design_matrix.T * (trials * prob * (1 - prob))
        ) @ design_matrix + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        # Cap each log-odds change at 1 so the Hessian stays accurate and the loss cannot increase.
        weights -= step / max(1, np.abs(design_matrix @ step).max())
        if gradient @ step < _TOLERANCE:
            return weights
    raise RuntimeError("The logistic regression did not converge.")
