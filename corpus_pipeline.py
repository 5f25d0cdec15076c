"""Corpus pipeline: toxicity filtering, near-deduplication, decontamination and tokenization.

Each stage takes the previous stage's output and the corpus directory, which contains the labels
and the benchmark. Filter stages preserve the input schema. Null and empty texts pass every filter
and produce no tokens.
"""

from pyspark.sql import DataFrame, SparkSession

from wreckon.llm import bpe, decontamination, near_duplicates, toxicity
from wreckon.llm.tables import repartition_if_small, read_table
from wreckon.workspace import drop_materialized, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled data in ``sf_dir`` and keep rows scoring below 0.3."""
    return toxicity.drop_toxic(docs, toxicity.fit_from_folder(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest-id row of each group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing edits to up to 20% of its words."""
    benchmark = decontamination.Benchmark(read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, benchmark)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed ``token_ids``, token count and round-trip check result."""
    return bpe.tokenize(docs, bpe.load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return docs
