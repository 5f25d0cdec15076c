"""Helpers to create, union and deduplicate DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wreckon.functions.digests import quoted, row_digest

# A digest is about as wide as this many columns, so it only saves space when it replaces more.
COLUMNS_PER_DIGEST = 3
HEAD_OVERSAMPLE_FACTOR = 20


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a stored table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def make_temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not a prefix of any existing column name."""
    while any(column.lower().startswith(name) for column in df.columns):
        name = "_" + name
    return name


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by on the shared key replaces a multi-way outer join with a single
    shuffle. Map-side aggregation prevents a hot key from overloading one task.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def select_with_digest(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` from an all-string DataFrame, replacing the rest with a digest if narrower.

    Row equality is preserved, so the narrower result can be used for deduplication.
    """
    other_columns = [column for column in df.columns if column not in columns]
    if len(other_columns) <= COLUMNS_PER_DIGEST:
        return df
    return df.select(*columns, row_digest(other_columns).alias("_digest"))


def take_distinct_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return `num_rows` arbitrary distinct rows, or all distinct rows if there are fewer.

    The first rows usually suffice. The full table is scanned only as a fallback.
    """
    rows = list(dict.fromkeys(df.take(HEAD_OVERSAMPLE_FACTOR * num_rows)))[:num_rows]
    if len(rows) < num_rows:
        rows = df.distinct().take(num_rows)
    return create_literal_df(df.sparkSession, rows, df.schema.toDDL())


def unpivot_columns(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot all columns except `id_columns` into ``column_name, value`` rows, including nulls."""
    value_columns = [column for column in df.columns if column not in id_columns]
    return df.select(*id_columns, _posexplode_columns(value_columns)).select(
        *id_columns, _column_name_at_position(value_columns), "value"
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Count each ``value`` per ``column_name`` in a single scan of an all-string DataFrame."""
    counts = (
        df.select(_posexplode_columns(df.columns)).groupBy("_position", "value").count()
    )
    return counts.select(_column_name_at_position(df.columns), "value", "count")


def _posexplode_columns(columns: list[str]) -> Column:
    values = F.expr(f"array({', '.join(map(quoted, columns))})")
    return F.posexplode(values).alias("_position", "value")


def _column_name_at_position(columns: list[str]) -> Column:
    return F.lit(columns)[F.col("_position")].alias("column_name")
