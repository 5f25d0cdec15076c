"""Estimate each host's bad-page rate from labelled pages using hierarchical empirical Bayes.

A host's rate has a beta prior centred on its registered domain's rate. The domain's prior is
centred on its public suffix's rate, and the suffix's on the overall rate. Prior strength is
estimated from the labels. Hosts with many labels stay close to their observed rate, while those
with few or none shrink towards the parent level. Implemented with native DataFrame expressions.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.operators.joins import skew_join
from wreckon.workspace import materialize

# Common multi-label public suffixes. Callers can pass the full Public Suffix List instead.
LONG_SUFFIXES = (
    "ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn "
    "com.mx com.tr com.tw edu.au github.io gov.uk net.au org.au org.uk"
).split()

# Prior strength limits, as a pseudo-count of pages. The default applies when the strength cannot
# be estimated, for example at a level with no siblings.
MIN_PRIOR_PAGES = 1.0
MAX_PRIOR_PAGES = 1000.0
DEFAULT_PRIOR_PAGES = 10.0

_HOST_HIERARCHY = ("suffix", "domain", "site")


class HierarchyLevel(NamedTuple):
    """The ``pages`` and ``bad`` counts per `key` value, and the prior strength for this level."""

    key: str
    counts: DataFrame
    prior_pages: float


class ReputationModel(NamedTuple):
    overall_rate: float
    levels: list[HierarchyLevel]
    long_suffixes: Collection[str]


def fit(
    outcomes: DataFrame, long_suffixes: Collection[str] = LONG_SUFFIXES
) -> ReputationModel:
    """Fit the model on rows with a ``host`` and a boolean ``bad``. Null outcomes are ignored."""
    host_counts = outcomes.groupBy("host", "bad").count().dropna()
    pages = F.col("count").cast("double")
    counts = (
        with_host_hierarchy(host_counts, long_suffixes)
        .groupBy(*_HOST_HIERARCHY)
        .agg(
            F.sum(pages).alias("pages"),
            F.sum(pages * F.col("bad").cast("int")).alias("bad"),
        )
    )
    levels = []
    for depth in reversed(range(len(_HOST_HIERARCHY))):
        counts = materialize(counts)
        parent_keys = _HOST_HIERARCHY[:depth]
        prior_pages = _estimate_prior_pages(counts, parent_keys)
        levels.insert(0, HierarchyLevel(_HOST_HIERARCHY[depth], counts, prior_pages))
        # Pages within a child group are correlated, so scale counts to the effective sample size.
        # Even a very large child contributes little more than the prior strength.
        discount = (prior_pages + 1) / (prior_pages + F.col("pages"))
        counts = counts.groupBy(*parent_keys).agg(
            *(F.sum(discount * F.col(name)).alias(name) for name in ("pages", "bad"))
        )
    overall_rate = counts.select(F.try_divide("bad", "pages")).first()[0]
    return ReputationModel(overall_rate or 0.0, levels, long_suffixes)


def with_posterior(
    hosts: DataFrame, model: ReputationModel, z_score: float
) -> DataFrame:
    """Return each ``host`` with its posterior mean ``bad_rate`` and lower bound ``bad_rate_bound``.

    As in the Wilson score interval, the bound is the rate from which the mean lies `z_score`
    standard deviations away. Unlike a normal approximation, it reflects the skew of the beta
    distribution near 0 and 1.
    """
    hierarchy = materialize(with_host_hierarchy(hosts, model.long_suffixes))
    estimates = hierarchy.withColumn("bad_rate", F.lit(model.overall_rate))
    for key, counts, prior_pages in model.levels:
        joined = skew_join(
            estimates, counts.select(key, "pages", "bad"), [key], "left", [hierarchy]
        )
        weight = F.zeroifnull("pages") + prior_pages
        rate = (F.zeroifnull("bad") + prior_pages * F.col("bad_rate")) / weight
        estimates = joined.withColumns({"bad_rate": rate, "weight": weight}).drop(
            "pages", "bad"
        )

    mean = F.col("bad_rate")
    z2_over_n = z_score**2 / (F.col("weight") + 1)
    bound = (
        mean + z2_over_n / 2 - F.sqrt(z2_over_n * (mean * (1 - mean) + z2_over_n / 4))
    ) / (1 + z2_over_n)
    return estimates.select(
        "host", "bad_rate", F.greatest(bound, F.lit(0.0)).alias("bad_rate_bound")
    )


def with_host_hierarchy(hosts: DataFrame, long_suffixes: Collection[str]) -> DataFrame:
    """Add ``site`` (the host without userinfo or port), ``domain`` and ``suffix`` columns.

    For an IP address, the domain is the address itself and the suffix is empty.
    """
    site, num_suffix_labels = F.col("site"), F.lit(1)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in long_suffixes}):
        has_known_suffix = F.substring_index(site, ".", -num_labels).isin(
            *long_suffixes
        )
        num_suffix_labels = F.when(has_known_suffix, num_labels).otherwise(
            num_suffix_labels
        )
    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])$")

    def get_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    sites = hosts.withColumn(
        "site", F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    )
    return sites.withColumns(
        {
            "domain": F.when(is_ip_address, site).otherwise(
                get_last_labels(num_suffix_labels + 1)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(
                get_last_labels(num_suffix_labels)
            ),
        }
    )


def _estimate_prior_pages(counts: DataFrame, parent_keys: tuple[str, ...]) -> float:
    """Estimate the prior strength (alpha + beta) by the method of moments.

    The estimate is the ratio of within-sibling variance to between-sibling variance.
    """
    parent_stats = counts.groupBy(*parent_keys).agg(
        F.expr("count(*) - 1").alias("between_freedom"),
        F.expr("sum(pages) - count(*)").alias("within_freedom"),
        F.expr("sum(bad * bad / pages) - sum(bad) * sum(bad) / sum(pages)").alias(
            "between"
        ),
        F.expr("sum(bad - bad * bad / pages)").alias("within"),
        F.expr("sum(pages) - sum(pages * pages) / sum(pages)").alias("size"),
    )
    totals = parent_stats.drop(*parent_keys).groupBy().sum().fillna(0).first()
    between_dof, within_dof, between_sum_sq, within_sum_sq, adjusted_size = totals
    if between_dof < 1 or within_dof < 1:
        return DEFAULT_PRIOR_PAGES
    within_variance = within_sum_sq / within_dof
    between_variance = (between_sum_sq - between_dof * within_variance) / adjusted_size
    if within_variance >= between_variance * MAX_PRIOR_PAGES:
        return MAX_PRIOR_PAGES
    return max(within_variance / between_variance, MIN_PRIOR_PAGES)
