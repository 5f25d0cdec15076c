import pytest
from pyspark.sql import functions as F

from tests.support import settings
from wreckon.functions import labels
from wreckon.functions.digests import array_digest, row_digest
from wreckon.functions.numbers import as_decimal, as_integer
from wreckon.operators.frames import create_literal_df

NON_NUMERIC_CASES = dict.fromkeys(
    [None, "", " ", "NA", "NaN", "1d", "1e3", "1 1", "\t1", "1\n", "-", "."]
)


def evaluate(spark, column_fn, texts) -> dict:
    df = create_literal_df(spark, zip(texts), "text string")
    return dict(df.select("text", column_fn("text")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_is_strict_and_never_raises(spark, ansi):
    integers = {
        "01": 1,
        " +7 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
    }
    decimals = {"01": 1.0, " -1.5 ": -1.5, ".5": 0.5, "2.": 2.0, "2147483648": 2.0**31}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate(spark, as_integer, integers | NON_NUMERIC_CASES)
            == integers | NON_NUMERIC_CASES
        )
        assert (
            evaluate(spark, as_decimal, decimals | NON_NUMERIC_CASES)
            == decimals | NON_NUMERIC_CASES
        )


def test_damage_level_requires_exactly_one_digit(spark):
    levels = {
        "NO DAMAGE": 0,
        "No Damage": None,
        "LEVEL 7 WRECKED": 7,
        "\n3\n": 3,
        "10": None,
    }
    assert evaluate(spark, labels.damage_level, levels) == levels


def test_out_of_range_damage_threshold_is_rejected():
    with pytest.raises(ValueError, match="from 0 to 8"):
        labels.is_damaged_above(9)


def test_digests_distinguish_rows_with_identical_concatenation(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        (None, None),
        ("", ""),
        ("a,", ""),
        ("a", ","),
    ]
    df = create_literal_df(spark, rows * 2, "x string, y string").withColumn(
        "both", F.array("x", "y")
    )
    for digest in (row_digest(["x", "y"]), array_digest("both")):
        assert df.select(digest).distinct().count() == len(rows)
