"""Allow or block pages by URL, applying rules first and falling back to host reputation."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.llm import host_reputation
from wreckon.llm.columns import lower_ascii, named, sanitize_text
from wreckon.llm.tables import read_table
from wreckon.operators.joins import skew_join
from wreckon.workspace import materialize

# Crawl policy: maps a host and path prefix to a verdict.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def url_verdicts(
    spark: SparkSession, folder: str, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Classify all ``pages``, deriving host reputation from the ``labels`` of their documents."""
    pages = read_table(spark, folder, "pages")
    return classify_urls(
        pages, page_outcomes(pages, read_table(spark, folder, "labels")), rules
    )


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``url, bad`` for each page whose path ends in the id of a labelled document.

    A page is bad if that document is toxic or of low quality.
    """
    doc_id = F.regexp_extract(extract_path("url"), r"/([0-9]+)(\.[a-z]+|/)?$", 1)
    page_docs = pages.select("url", doc_id.try_cast("long").alias("doc_id")).dropna()
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("bool_or(toxic = 1 OR quality = 0) AS bad")
    )
    return skew_join(page_docs, doc_labels, ["doc_id"]).select("url", "bad")


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Mapping[str, str],
    max_bad_rate: float = 0.5,
    z_score: float = 1.645,
    id_column: str = "page_id",
    url_column: str = "url",
    long_suffixes: Collection[str] = host_reputation.LONG_SUFFIXES,
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, matching ``rule``, ``verdict`` and host reputation.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest matching rule applies, with ties broken by the longer host. If no rule matches, a page
    is blocked when the lower posterior bound of its host's bad rate exceeds `max_bad_rate`. The
    default `z_score` gives a 95% bound. `outcomes` holds labelled pages as ``url, bad``.
    `long_suffixes` lists multi-label public suffixes, whose subdomains are unrelated.

    A null URL or one without ``://`` has an empty host and path. An unlabelled host takes its
    reputation from related hosts; with no labels at all, reputation blocks nothing. Every row is
    classified, including duplicates and rows with a null id. Other columns are ignored.
    """
    if not all(
        "/" in rule and verdict in ("allow", "block") for rule, verdict in rules.items()
    ):
        raise ValueError(
            "A rule is a host with a path, and its verdict is allow or block."
        )
    urls = pages.select(
        named(id_column).alias("id"),
        extract_host(url_column).alias("host"),
        extract_path(url_column).alias("path"),
    )
    host_labels = outcomes.select(extract_host("url").alias("host"), "bad")
    reputation = host_reputation.fit(host_labels, long_suffixes)
    hosts = host_reputation.with_posterior(
        urls.select("host").distinct(), reputation, z_score
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    return (
        skew_join(urls, materialize(hosts), ["host"])
        .withColumn("fitting", _match_longest_rule(rules))
        .select(
            F.col("id").alias(id_column),
            "host",
            "path",
            "fitting.rule",
            F.coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
            "bad_rate",
            "bad_rate_bound",
        )
    )


def extract_host(url_column: str) -> Column:
    return lower_ascii(F.regexp_extract(sanitize_text(url_column), "://([^/?#]*)", 1))


def extract_path(url_column: str) -> Column:
    return F.regexp_extract(sanitize_text(url_column), "://[^/?#]*([^?#]*)", 1)


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    ):
        host = rule[: rule.index("/")].lower()
        path = rule[rule.index("/") :]
        host_matches = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        rule_struct = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        cases.append(F.when(host_matches & F.col("path").startswith(path), rule_struct))
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))
