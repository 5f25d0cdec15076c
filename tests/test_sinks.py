import random

import pytest

from tests.support import to_multiset
from wreckon.operators.frames import create_literal_df
from wreckon.sources.sinks import FORMATS, store


@pytest.mark.parametrize("file_format", FORMATS)
def test_store_round_trips_strings_and_overwrites_existing_output(
    spark, tmp_path, file_format
):
    rng = random.Random(0)
    values = [
        "".join(rng.choices('a ,"\\\r\n\té#', k=rng.randrange(5))) for _ in range(600)
    ]
    values += [None, "NA", "007", "null", "long " * 5000]
    rows = [*zip(values, reversed(values)), (None, None)]
    store(create_literal_df(spark, [(1,)], "earlier int"), str(tmp_path), file_format)
    df = create_literal_df(spark, rows, "a string, b string")
    assert to_multiset(store(df, str(tmp_path), file_format)) == to_multiset(rows)


def test_empty_csv_output_includes_header(spark, tmp_path):
    assert store(
        create_literal_df(spark, [], "a string, b long"), str(tmp_path), "csv"
    ).isEmpty()
    assert [path.read_text() for path in tmp_path.glob("*.csv")] == ["a,b\n"]


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    rows = [("A",), (None,), ("B",)]
    assert to_multiset(
        store(create_literal_df(spark, rows, "make string"), str(tmp_path), "csv")
    ) == to_multiset(rows)
