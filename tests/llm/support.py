"""Synthetic texts and edge-case DataFrames shared by the text operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import to_multiset, run_sql
from wreckon.operators.frames import create_literal_df

# Column names the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "id score found leaks affected version block host path file words coded payload digest key a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "\x00\x1c\x85\xa0\u2003\u212a İß",
    "日本語のテキスト、そして 🙂🙂 e\u0301",
    "it's THEY'RE we'll 'd ''s x's'm\n't  '",
    "a  b \n c\t\td   ",
    "x" * 3000,
]


def random_words(seed, count: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(seed, count: int) -> str:
    return " ".join(random_words(seed, count))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit(name).alias(name) for name in CLASHING_COLUMNS if name not in df.columns
    )
    return df.select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the columns in ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )


def edge_case_rows(long_text: str) -> list[tuple]:
    """Return rows for the edge-case texts and ``long_text``, plus a duplicate and a null-id row."""
    return [*enumerate([*EDGE_CASE_TEXTS, long_text]), (3, "word"), (None, "no id")]


def assert_equals_sql(result: DataFrame, folder: str, query: str) -> None:
    expected = run_sql(folder, query)
    assert result.columns == [column[0] for column in expected.description]
    assert to_multiset(result) == to_multiset(expected.fetchall())
