"""Detect and remove documents that contain exact or approximate matches of benchmark items.

Texts are compared at the word level, ignoring case and punctuation. The benchmark is sent to each
task, which avoids shuffling the corpus and prevents skew from frequent n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.llm.columns import named, sanitize_text
from wreckon.llm.edit_matching import PieceIndex
from wreckon.llm.kernels import apply_kernel
from wreckon.llm.tables import repartition_if_small, read_table
from wreckon.operators.frames import make_temp_column_name
from wreckon.workspace import drop_materialized, materialize

LEAKS_TYPE = "array<struct<item: string, item_words: int, edits: int, end_word: long>>"


@dataclass(frozen=True)
class Benchmark:
    """A table of benchmark items and the matching thresholds used to detect leaks.

    An item of n words matches within a word-level edit distance of ``n * error_percent // 100``.
    Null items are ignored, as are items shorter than `min_words` words, which would match clean
    text by chance. Items are deduplicated. Tasks receive at most `max_shard_bytes` of items (or one
    oversized item) at a time; a larger benchmark requires one pass over the corpus per shard.
    """

    items: DataFrame
    id_column: str = "item_id"
    text_column: str = "text"
    error_percent: int = 20
    min_words: int = 5
    max_shard_bytes: int = 8 << 20

    def __post_init__(self):
        if not 0 <= self.error_percent < 100 or self.min_words < 1:
            raise ValueError("A leak must keep at least one word of its item.")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, leak count and ``leaks`` as JSON."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )
    annotated = with_leaks(docs, Benchmark(read_table(spark, data_dir, "benchmark")))
    return annotated.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_leaks"),
        F.to_json("leaks").alias("leaks"),
    )


def with_leaks(
    docs: DataFrame,
    benchmark: Benchmark,
    text_column: str = "text",
    output_column: str = "leaks",
) -> DataFrame:
    """Add or replace a column with a sorted array of the benchmark items in each row's full text.

    Each entry contains the ``item`` id as a string, its length ``item_words``, the minimum edit
    distance ``edits`` and the best match's zero-based, exclusive ``end_word``. Ties resolve to the
    earliest match. The array is empty if the text is null or empty, or if the benchmark is empty.
    Duplicate rows are preserved.
    """
    temp_column = make_temp_column_name(docs, f"{output_column}_so_far")
    annotated = docs.withColumn(temp_column, F.array().cast(LEAKS_TYPE))
    materialized = []
    for shard_index, leaks in enumerate(_find_leaks_by_shard(benchmark, text_column)):
        if shard_index:
            annotated = materialize(annotated)
            drop_materialized(*materialized)
            materialized = [annotated]
        annotated = annotated.withColumn(temp_column, F.concat(temp_column, leaks))
    return annotated.withColumn(output_column, F.sort_array(temp_column)).drop(
        temp_column
    )


def drop_contaminated(
    docs: DataFrame, benchmark: Benchmark, text_column: str = "text"
) -> DataFrame:
    """Return the rows in which `with_leaks` finds no leaks, preserving all input columns."""
    leaks = make_temp_column_name(docs, "leaks")
    return (
        with_leaks(docs, benchmark, text_column, leaks)
        .filter(F.size(leaks) == 0)
        .drop(leaks)
    )


def _find_leaks_by_shard(benchmark: Benchmark, text_column: str) -> Iterator[Column]:
    items = benchmark.items.select(
        named(benchmark.id_column).cast("string").alias("item"),
        sanitize_text(benchmark.text_column).alias("text"),
    )
    for shard in _split_into_shards(items.distinct(), benchmark.max_shard_bytes):
        shard_table = shard.toArrow()
        index_factory = partial(
            PieceIndex,
            shard_table["item"].to_pylist(),
            shard_table["text"].combine_chunks(),
            benchmark.error_percent,
            benchmark.min_words,
        )
        yield apply_kernel(index_factory, sanitize_text(text_column), LEAKS_TYPE)


def _split_into_shards(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively split items by hash until each shard fits in `max_bytes` or has only one item."""
    item_bytes = F.octet_length(F.concat_ws(" ", "item", "text"))
    item_count, total_bytes = items.agg(F.count("*"), F.sum(item_bytes)).first()
    if item_count > 1 and total_bytes > max_bytes:
        has_negative_hash = F.xxhash64(F.lit(depth), "item", "text") < 0
        for predicate in (has_negative_hash, ~has_negative_hash):
            yield from _split_into_shards(items.filter(predicate), max_bytes, depth + 1)
    elif item_count:
        yield items
