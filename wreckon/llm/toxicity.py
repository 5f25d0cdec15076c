"""Toxicity scoring with a recurrent neural network trained on labelled documents."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.llm.columns import named, sanitize_text
from wreckon.llm.kernels import apply_kernel
from wreckon.llm.tables import repartition_if_small, read_table
from wreckon.llm.toxicity_model import ToxicityModel, train
from wreckon.operators.frames import create_literal_df, union_by_name
from wreckon.workspace import materialized

TOXIC_FROM = 0.3


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label and ``held_out`` flag."""
    return (
        repartition_if_small(read_table(spark, folder, "documents"))
        .select(
            "doc_id",
            is_held_out("doc_id").alias("held_out"),
            toxicity(fit_from_folder(spark, folder)).alias("score"),
        )
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
    )


def is_held_out(id_column: str) -> Column:
    """Check whether an id is in the deterministic 25% holdout set used for evaluation."""
    return (F.crc32(named(id_column).cast("string")) % 4).eqNullSafe(2)


def fit_from_folder(spark: SparkSession, folder: str) -> ToxicityModel:
    """Run `fit` on a folder's ``documents`` and ``labels``, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out("doc_id"))
    return fit(read_table(spark, folder, "documents"), labels)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_texts_per_class: int = 2500,
    max_bytes: int = 24 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on a deterministic sample of the documents labelled 1 (toxic) or 0 (clean).

    Only sampled texts are collected to the driver, and they are never truncated. The sample has at
    most `max_texts_per_class` texts per class and `max_bytes` in total.

    Null labels, null ids and labels without a document are ignored. An id with conflicting labels
    is treated as toxic, and duplicate ids count once. Unless both classes are present, the model
    scores every text with the fraction of toxic labels, which is 0 if there are none.
    """
    texts = docs.select(
        named(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    resolved_labels = (
        labels.groupBy(named(id_column).alias("id"))
        .agg(F.bool_or(named(label_column).cast("boolean")).alias("toxic"))
        .dropna()
        .join(texts.select("id"), "id", "left_semi")
        .withColumn("draw", F.xxhash64("id"))
    )
    with materialized(resolved_labels) as train_labels:
        toxic_fraction = (
            train_labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
        )
        class_dfs = (
            train_labels.filter(F.col("toxic") == label) for label in (True, False)
        )
        sampled_labels = union_by_name(
            *(df.orderBy("draw").limit(max_texts_per_class) for df in class_dfs)
        )
        labelled_texts = texts.join(F.broadcast(sampled_labels), "id")
        deduplicated = labelled_texts.groupBy("draw", "toxic").agg(
            F.min("text").alias("text")
        )
        with materialized(deduplicated) as sample:
            train_data = (
                _limit_sample_bytes(sample, max_bytes).toArrow().sort_by("draw")
            )
    return train(
        train_data["text"].combine_chunks(),
        np.asarray(train_data["toxic"], bool),
        toxic_fraction,
    )


def toxicity(model: ToxicityModel, text_column: str = "text") -> Column:
    """Return the probability that a text is toxic, using overlapping windows over the full text.

    Null texts and texts with no words score 0. Rows are independent, so equal texts score the same.
    """
    return apply_kernel(lambda: model.score, sanitize_text(text_column), "double")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXIC_FROM,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose `toxicity` score is below `threshold`, preserving all columns."""
    return docs.filter(toxicity(model, text_column) < threshold)


def _limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Greedily select texts in ``draw`` order, within a budget of half of `max_bytes` per class."""
    remaining_bytes = dict.fromkeys((True, False), max_bytes // 2)
    selected_keys = []
    sizes = sample.select("draw", "toxic", F.octet_length("text")).collect()
    for sample_key, is_toxic, size in sorted(sizes):
        if size <= remaining_bytes[is_toxic]:
            remaining_bytes[is_toxic] -= size
            selected_keys.append((sample_key,))
    return sample.join(
        F.broadcast(create_literal_df(sample.sparkSession, selected_keys, "draw long")),
        "draw",
    )
