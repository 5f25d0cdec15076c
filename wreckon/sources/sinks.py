"""Write results in overwrite mode, with options that let values round-trip unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wreckon.filesystem import join_path, exists

FORMATS = ("csv", "json", "parquet", "orc")

# RFC 4180 quoting. Spark's defaults would trim leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Unicode non-characters. A null marker that never occurs in the data lets the reader distinguish
# an unquoted empty field (null) from a quoted one (empty string).
_UNUSED_TEXT = "\uffff\ufffe"


def write_result(df: DataFrame, path: str, file_format: str = "csv") -> None:
    """Overwrite `path` with the DataFrame. CSV output has a header even if there are no rows."""
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
    if file_format.lower() == "csv":
        # A null in a single-column CSV would be a blank line, which writers and readers both skip.
        options |= _CSV_DIALECT | {"quoteAll": len(df.columns) == 1}
    df.write.options(**options).save(path, format=file_format, mode="overwrite")


def read_result(
    spark: SparkSession, path: str, schema: StructType | str, file_format: str = "csv"
) -> DataFrame:
    """Read the output of `write_result`. In a single-column CSV, empty strings are read as null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    options = {}
    if file_format.lower() == "csv":
        null_marker = _UNUSED_TEXT if len(schema) > 1 else ""
        options = _CSV_DIALECT | {"multiLine": True, "nullValue": null_marker}
    return spark.read.options(**options).load(path, format=file_format, schema=schema)


def store(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite `path` with `df` and return a DataFrame backed by the written files."""
    write_result(df, path, file_format)
    return read_result(df.sparkSession, path, df.schema, file_format)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join_path(path, "_SUCCESS"))
