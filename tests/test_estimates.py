"""Check that approximate aggregates stay within their stated error bounds."""

import random
from collections import Counter, defaultdict

import pytest

from tests.support import append_rows, as_if_huge, to_multiset, collect_tuples, run_sql
from wreckon.functions import sql_text as sql
from wreckon.plans import estimates

EXACT_DISTINCT_SQL = f"""
    SELECT grouping(veh_make_id) = 1, veh_make_id, count(*), count(DISTINCT crash_id),
           count(DISTINCT upper(vin)) FILTER ({sql.VALID_VIN})
    FROM units GROUP BY ROLLUP (veh_make_id)
"""


@pytest.fixture(autouse=True)
def with_empty_partitions(spark):
    with as_if_huge(spark):
        yield


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_small_distinct_counts_are_exact(spark, request, data):
    input_dir = request.getfixturevalue(data)
    expected = run_sql(input_dir, EXACT_DISTINCT_SQL).fetchall()
    assert to_multiset(
        estimates.approx_distinct_by_make(spark, input_dir)
    ) == to_multiset(expected)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark, tmp_path
):
    rows = [
        {"crash_id": str(n // 2), "vin": f"{n:017}", "veh_make_id": "AB"[n % 2]}
        for n in range(80_000)
    ]
    append_rows(tmp_path, "units", rows)
    baseline = collect_tuples(
        estimates.approx_distinct_by_make(spark, str(tmp_path)).drop("raw_rows")
    )
    for is_total, _, crashes, vehicles in baseline:
        assert crashes == pytest.approx(40_000, rel=0.03)
        assert vehicles == pytest.approx(80_000 if is_total else 40_000, rel=0.03)

    append_rows(tmp_path, "units", random.Random(0).sample(rows, 50_000))
    assert to_multiset(
        estimates.approx_distinct_by_make(spark, str(tmp_path)).drop("raw_rows")
    ) == to_multiset(baseline)


def test_frequent_zips_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    counts = Counter({"hot": 30_000, "": 700, "at the limit": 500, "too rare": 399})
    zips = [
        *counts.elements(),
        *map(str, range(100_000 - counts.total())),
        *[None] * 900,
    ]
    random.Random(0).shuffle(zips)
    for part in range(3):
        append_rows(
            tmp_path, "persons", [{"drvr_zip": value} for value in zips[part::3]]
        )
    frequent_zips = collect_tuples(
        estimates.approx_frequent_driver_zips(spark, str(tmp_path))
    )
    assert {value for value, _, _ in frequent_zips} == {"hot", "", "at the limit"}
    assert all(
        abs(estimate - counts[value]) <= 35 and total == 100_000
        for value, estimate, total in frequent_zips
    )


def test_empty_persons_table_returns_no_estimates(spark, empty_dir):
    assert collect_tuples(estimates.approx_frequent_driver_zips(spark, empty_dir)) == []
    assert collect_tuples(estimates.age_quantiles(spark, empty_dir)) == []


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_age_quantiles_match_nearest_rank_percentiles(spark, request, data):
    input_dir = request.getfixturevalue(data)
    ages_by_severity = defaultdict(list)
    ages_sql = f"SELECT prsn_injry_sev_id, {sql.cast_integer('prsn_age')} AS age FROM {sql.PERSONS}"
    for severity, age in run_sql(
        input_dir, f"{ages_sql} WHERE age BETWEEN 0 AND 120"
    ).fetchall():
        ages_by_severity[severity].append(age)
    assert to_multiset(estimates.age_quantiles(spark, input_dir)) == to_multiset(
        (
            severity,
            percentile,
            len(ages),
            sorted(ages)[(len(ages) * percentile - 1) // 100],
        )
        for severity, ages in ages_by_severity.items()
        for percentile in (10, 25, 50, 75, 90, 99)
    )
