"""Predict the probability of serious or fatal injury with logistic regression."""

import json

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import labels
from wreckon.functions.digests import row_digest
from wreckon.models.holdout import is_held_out
from wreckon.operators.units import group_by_unit
from wreckon.schema import FACTOR_COLUMNS, UNIT_KEY
from wreckon.sources.catalog import Source, open_catalog
from wreckon.workspace import checkpoint, materialize

# Size of the hashed feature space. Hashing handles any cardinality without dropping categories.
NUM_FEATURES = 1 << 16
# Ridge penalty, expressed as a number of observations. Shrinks the weights of rare categories.
PRIOR_ROWS = 20

_UNIT_COLUMNS = [
    "veh_body_styl_id",
    "veh_dmag_scl_1_id",
    "veh_dmag_scl_2_id",
    *FACTOR_COLUMNS,
]
_PERSON_CATEGORICAL_COLUMNS = [
    "prsn_type_id",
    "prsn_gndr_id",
    "prsn_rest_id",
    "prsn_airbag_id",
]
_PERSON_COLUMNS = ["prsn_injry_sev_id", "prsn_age", *_PERSON_CATEGORICAL_COLUMNS]


def injury_risk_model(spark: SparkSession, source: Source) -> DataFrame:
    """Score each person whose unit key has one distinct unit record and one distinct person record.

    The model is trained on vehicle, damage and driver features from crashes outside the holdout
    set. Casualty counts are excluded to avoid target leakage.
    """
    catalog = open_catalog(spark, source)
    units = _get_unambiguous_records(catalog.raw("units"), _UNIT_COLUMNS)
    persons = _get_unambiguous_records(catalog.raw("persons"), _PERSON_COLUMNS)
    injury = F.col("prsn_injry_sev_id")
    is_severe = F.when(injury.isin(*labels.SEVERE_INJURIES), True)
    is_severe = is_severe.when(injury.isin(*labels.NON_SEVERE_INJURIES), False)
    numeric, categorical = _build_features()
    base_columns = [*UNIT_KEY, "held_out", "severe"]
    features_df = materialize(
        units.join(persons, UNIT_KEY)
        .withColumns(
            {"held_out": is_held_out(), "severe": is_severe, **numeric, **categorical}
        )
        .select(*base_columns, *numeric, *categorical)
    )
    train_df = features_df.filter(~F.col("held_out") & F.col("severe").isNotNull())
    probability = _fit_probability_expr(train_df, list(numeric), list(categorical))
    return features_df.select(*base_columns, probability.alias("probability"))


def _get_unambiguous_records(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return one row of the given columns per unit, excluding units with conflicting rows."""
    hashed_df = df.select(*UNIT_KEY, *columns, row_digest(df.columns).alias("digest"))
    records = group_by_unit(hashed_df).agg(
        (F.min("digest") == F.max("digest")).alias("is_sole"),
        *(F.any_value(column).alias(column) for column in columns),
    )
    return records.filter("is_sole").drop("is_sole")


def _build_features() -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the numeric and categorical feature expressions, each keyed by name."""
    first_damage = labels.damage_level("veh_dmag_scl_1_id")
    numeric = {
        "first_damage": first_damage,
        "first_damage_missing": first_damage.isNull(),
        "second_damage": labels.damage_level("veh_dmag_scl_2_id"),
        "alcohol": labels.has_factor("ALCOHOL"),
        "speed": labels.has_factor("SPEED"),
    }
    categorical = {
        name: F.upper(F.trim(name))
        for name in ["veh_body_styl_id", *_PERSON_CATEGORICAL_COLUMNS]
    }
    categorical["age_band"] = F.floor(labels.parse_age() / 20).cast("string")
    return {
        name: F.zeroifnull(value.cast("int")) for name, value in numeric.items()
    }, categorical


def _fit_probability_expr(
    train_df: DataFrame, numeric_columns: list[str], categorical_columns: list[str]
) -> Column:
    """Fit the model and return it as a column expression, so executors need no model object."""
    # Encode each person as a bag of terms: one per categorical feature, plus each numeric
    # feature's term repeated as many times as its value.
    terms = F.concat(
        F.array(*(F.xxhash64(F.lit(name), name) for name in categorical_columns)),
        *(F.array_repeat(F.xxhash64(F.lit(name)), name) for name in numeric_columns),
    )
    # Aggregate identical examples into weighted rows, so the table scanned on each solver
    # iteration is bounded by the number of distinct examples.
    label = F.col("severe").cast("double").alias("label")
    weighted_examples = checkpoint(
        train_df.groupBy(label, terms.alias("terms")).count()
    )
    class_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
    num_observations = sum(class_counts.values())
    if len(class_counts) < 2:
        return F.lit((class_counts.get(1.0, 0) + 1) / (num_observations + 2))

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=PRIOR_ROWS / num_observations, tol=1e-3
    )
    model = estimator.fit(hashing_tf.transform(weighted_examples))
    # Serialize the weights as JSON to send them to the JVM in one call. The lookup below uses
    # `hash` to match HashingTF's term indexing.
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    log_odds = F.aggregate(
        terms,
        F.lit(model.intercept),
        lambda acc, term: acc + weights[F.pmod(F.hash(term), F.lit(NUM_FEATURES))],
    )
    return 1 / (1 + F.exp(-log_odds))
