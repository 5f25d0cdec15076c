"""Validate models against their defining equations or by their accuracy on held-out rows."""

from collections import Counter

import numpy as np
import pytest

from tests.support import to_multiset, collect_tuples, run_sql, write_tables
from wreckon.functions import sql_text as sql
from wreckon.models.body_style import impute_body_style
from wreckon.models.fatality_odds import fatality_odds_ratios
from wreckon.models.injury_risk import injury_risk_model
from wreckon.models.offences import charge_offence_groups
from wreckon.models.toughness import model_toughness_ratings
from wreckon.models.zip_segments import zip_risk_segments

DRIVER_OBSERVATIONS_SQL = f"""
    SELECT 1, level, motorcycle, alcohol, if(prsn_rest_id = 'NONE', 1, 0),
           if(prsn_airbag_id = 'NOT DEPLOYED', 1, 0), if(prsn_gndr_id = 'MALE', 1, 0),
           if({sql.KILLED}, 1, 0)
    FROM {sql.PERSONS} JOIN (
        SELECT crash_id, unit_nbr, max({sql.level()}) AS level,
               max(if({sql.ALCOHOL}, 1, 0)) AS alcohol,
               max(if(veh_body_styl_id LIKE '%MOTORCYCLE%', 1, 0)) AS motorcycle
        FROM units GROUP BY ALL) {sql.USING_UNIT_KEY}
    WHERE prsn_type_id LIKE 'DRIVER%' AND level IS NOT NULL
"""

PAIRWISE_COMPARISONS_SQL = f"""
    WITH sides AS (
        SELECT crash_id, veh_make_id AS make, veh_mod_id AS model, {sql.level()} AS level
        FROM {sql.UNITS} QUALIFY count(*) OVER (PARTITION BY crash_id) = 2
            AND make NOT IN ('NA', 'UNKNOWN') AND model NOT IN ('NA', 'UNKNOWN'))
    SELECT (a.make, a.model) AS winner, (b.make, b.model) AS loser
    FROM sides a JOIN sides b USING (crash_id) WHERE a.level < b.level AND winner <> loser
"""

UNIQUE_UNIT_KEYS_SQL = " INTERSECT ".join(
    f"SELECT crash_id, unit_nbr FROM {table} WHERE {sql.HAS_UNIT_KEY}"
    " GROUP BY ALL HAVING count(*) = 1"
    for table in (sql.UNITS, sql.PERSONS)
)

ZIP_SHARES_SQL = f"""
    SELECT ownr_zip, count(*), avg(if({sql.ALCOHOL}, 1, 0)),
           avg(if({sql.ALCOHOL.replace("ALCOHOL", "SPEED")}, 1, 0)),
           avg(if(veh_hnr_fl = 'Y', 1, 0)), avg(if(fin_resp_type_id = 'NA', 1, 0))
    FROM {sql.UNITS} WHERE regexp_full_match(ownr_zip, '[0-9]{{5}}')
    GROUP BY 1 HAVING count(*) >= 10
"""


@pytest.mark.parametrize(
    "job",
    [
        injury_risk_model,
        fatality_odds_ratios,
        impute_body_style,
        zip_risk_segments,
        model_toughness_ratings,
        charge_offence_groups,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert collect_tuples(job(spark, empty_dir)) == []


def test_injury_risk_auc_and_brier_score_on_held_out_crashes(spark, medium_dir):
    scored = injury_risk_model(spark, medium_dir).collect()
    assert to_multiset(row[:2] for row in scored) == to_multiset(
        run_sql(medium_dir, UNIQUE_UNIT_KEYS_SQL).fetchall()
    )
    labelled = [row for row in scored if row.severe is not None]
    base_rate = np.mean([row.severe for row in labelled if not row.held_out])
    y_true, y_prob = np.array(
        [(row.severe, row.probability) for row in labelled if row.held_out]
    ).T
    concordance = np.sign(y_prob[y_true == 1][:, None] - y_prob[y_true == 0])
    assert (concordance.mean() + 1) / 2 > 0.8
    assert np.mean((y_prob - y_true) ** 2) < 0.9 * np.mean((base_rate - y_true) ** 2)


def test_injury_risk_excludes_held_out_crashes_from_training(spark, tmp_path):
    injuries = {
        "10": "KILLED",
        "11": "KILLED",
        "12": "UNHURT",
        "13": "UNHURT",
        "14": "NA",
    }
    rows = [
        {"crash_id": c, "unit_nbr": "1", "prsn_injry_sev_id": i}
        for c, i in injuries.items()
    ]
    scored_df = injury_risk_model(
        spark, write_tables(tmp_path, units=rows, persons=rows * 2)
    )
    assert to_multiset(
        scored_df.select("held_out", "severe", "probability")
    ) == to_multiset(
        [(True, True, 0.25), (False, False, 0.25)] * 2 + [(False, None, 0.25)]
    )


def test_rare_category_in_high_cardinality_feature_affects_risk(spark, tmp_path):
    common_cases = [
        (f"STYLE {n % 200}", "KILLED" if n % 23 == 0 else "UNHURT") for n in range(4000)
    ]
    rows = [
        {
            "crash_id": f"{n}5",
            "unit_nbr": "1",
            "veh_body_styl_id": style,
            "prsn_injry_sev_id": severity,
        }
        for n, (style, severity) in enumerate(
            [("ROCKET", "KILLED")] * 10 + common_cases
        )
    ]
    scored = injury_risk_model(
        spark, write_tables(tmp_path, units=rows, persons=rows)
    ).collect()
    risk_by_crash = {row.crash_id: row.probability for row in scored}
    assert risk_by_crash["05"] > 0.8 > 0.1 > np.median(list(risk_by_crash.values()))


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_odds_ratios_minimise_the_penalised_loss(spark, request, data):
    input_dir = request.getfixturevalue(data)
    observations = np.array(
        run_sql(input_dir, DRIVER_OBSERVATIONS_SQL).fetchall(), dtype=float
    )
    design_matrix = observations[:, :-1]
    y_true = observations[:, -1]
    fitted = fatality_odds_ratios(spark, input_dir).collect()
    weights = np.log([row.odds_ratio for row in fitted])
    gradient = design_matrix.T @ (
        1 / (1 + np.exp(-design_matrix @ weights)) - y_true
    ) + [0, *weights[1:]]
    assert np.abs(gradient).max() < 1e-7
    assert {row.observations for row in fitted} == {len(y_true)}


def test_style_imputation_matches_or_beats_per_model_mode_baseline(spark, medium_dir):
    rows = impute_body_style(spark, medium_dir).collect()
    columns = "crash_id, unit_nbr, veh_make_id, veh_mod_id, veh_body_styl_id"
    units_sql = f"SELECT {columns}, coalesce(crash_id[-1] IN ('0', '1'), false) FROM {sql.UNITS}"
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        run_sql(medium_dir, units_sql).fetchall()
    )

    labelled = run_sql(
        medium_dir, f"{units_sql} WHERE veh_body_styl_id NOT IN {sql.SENTINELS}"
    ).fetchall()
    training_counts = Counter(row[2:5] for row in labelled if not row[5])
    mode_by_model = {
        (make, model): style
        for (make, model, style), _ in training_counts.most_common()[::-1]
    }
    assert {row.predicted_style for row in rows} <= {
        style for *_, style in training_counts
    }
    baseline_correct = sum(
        mode_by_model.get(row[2:4]) == row[4] for row in labelled if row[5]
    )
    assert (
        sum(row.predicted_style == row[4] for row in rows if row.held_out)
        >= baseline_correct
    )


def test_unseen_vehicles_use_fallback_and_held_out_styles_do_not_leak(spark, tmp_path):
    vehicles = [
        ("2", "A", "x", "VAN", "VAN"),
        ("3", "A", "x", "VAN", "VAN"),
        ("4", None, None, "BUS", "BUS"),
        ("5", None, None, "NA", "BUS"),
        ("10", "B", "z", "TRUCK", "VAN"),
    ]
    columns = [
        "crash_id",
        "veh_make_id",
        "veh_mod_id",
        "veh_body_styl_id",
        "predicted_style",
    ]
    input_dir = write_tables(
        tmp_path, units=[dict(zip(columns, vehicle)) for vehicle in vehicles]
    )
    assert to_multiset(
        impute_body_style(spark, input_dir).select(*columns)
    ) == to_multiset(vehicles)


def test_segments_have_lower_inertia_than_speeding_quartiles(spark, medium_dir):
    rows = sorted(
        zip_risk_segments(spark, medium_dir).collect(), key=lambda row: (row[3], row[0])
    )
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        run_sql(medium_dir, ZIP_SHARES_SQL).fetchall()
    )
    points = np.array([row[2:6] for row in rows])
    indices = np.arange(len(rows))

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(4)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    segments = np.array([row.segment for row in rows])
    quartiles = indices * 4 // len(rows)
    assert set(segments) == {0, 1, 2, 3}
    assert np.mean(squared_distances(segments).argmin(axis=1) == segments) >= 0.99
    assert (
        squared_distances(segments)[indices, segments].sum()
        < squared_distances(quartiles)[indices, quartiles].sum()
    )


def test_fewer_zip_codes_than_segments(spark, awkward_dir):
    segmented_df = zip_risk_segments(spark, awkward_dir).filter(
        "segment BETWEEN 0 AND 3"
    )
    assert to_multiset(segmented_df.drop("segment")) == to_multiset(
        run_sql(awkward_dir, ZIP_SHARES_SQL).fetchall()
    )


@pytest.fixture
def ladder_dir(tmp_path):
    """Write a slow-converging case: only adjacent models are compared, and the stronger usually wins."""
    comparisons = [("a", "b")] * 200 + [("b", "c")] * 30 + [("c", "b"), ("x", "y")] * 3
    units = [
        {
            "crash_id": str(crash_id),
            "veh_make_id": "M",
            "veh_mod_id": model,
            "veh_dmag_scl_1_id": level,
        }
        for crash_id, pair in enumerate(comparisons)
        for model, level in zip(pair, ["NO DAMAGE", "LEVEL 3"])
    ]
    return write_tables(tmp_path, units=units)


@pytest.mark.parametrize("data", ["medium_dir", "ladder_dir"])
def test_fitted_strengths_reproduce_observed_wins(spark, request, data):
    input_dir = request.getfixturevalue(data)
    ratings = {
        row[:2]: row for row in model_toughness_ratings(spark, input_dir).collect()
    }
    comparisons = run_sql(input_dir, PAIRWISE_COMPARISONS_SQL).fetchall()
    assert set(ratings) == {model for pair in comparisons for model in pair}
    for model, (*_, comparison_count, wins, strength) in ratings.items():
        opponents = [
            ratings[a if b == model else b] for a, b in comparisons if model in (a, b)
        ]
        assert (comparison_count, wins) == (
            len(opponents),
            sum(winner == model for winner, _ in comparisons),
        )
        opponent_strengths = [1, 1, *(opponent.strength for opponent in opponents)]
        assert sum(
            strength / (strength + t) for t in opponent_strengths
        ) == pytest.approx(wins + 1, rel=0.005)
