"""Parse CSV text into rows using each file's own header.

Files differ in column order and may have missing or extra columns. Spark's CSV reader cannot handle
this schema drift because it applies one header to all files. Sources therefore produce *chunks*:
rows with a file's ``header`` line and a ``text`` of complete data lines, including line endings.
This module resolves columns by name.

Each line is one record. Fields are comma-separated and may be enclosed in double quotes, within
which a backslash escapes a quote. Empty or missing fields are null; all other text is preserved,
including quotes that do not enclose a whole field. Spark's own parser is not used because it
repairs such quotes and treats other backslashes as escapes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.functions.digests import quoted
from wreckon.workspace import materialize

_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\"?+)*+"'
_FIELD_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"

# Parquet's defaults assume small rows and would put hundreds of chunks in a row group, which one
# task must then hold in memory. Dictionary encoding also hides their true size from the writer.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
    "parquet.enable.dictionary": False,
}


def split_lines(column: str) -> Column:
    """Split text into lines. The last element is empty unless the text has no trailing newline."""
    return F.split(F.replace(column, F.lit("\r\n"), F.lit("\n")), "\n")


def stage_chunks(chunks: DataFrame, partition_by: str) -> DataFrame:
    """Materialize chunks for reuse, in small row groups so a large file can be read in parallel."""
    return materialize(chunks, partition_by, **_SMALL_ROW_GROUP_OPTIONS)


def count_fields(line: Column) -> Column:
    return F.regexp_count(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))


def split_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted field values."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('\\"'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
        return F.when(is_quoted, unescaped).otherwise(field)

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))
    # For lines without quotes, the regex is equivalent to splitting on commas.
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def header_names() -> Column:
    """Return a chunk's lowercase column names with the BOM stripped. Empty names become null."""
    names = split_fields(F.lower(F.ltrim(split_lines("header")[0], F.lit("\ufeff"))))
    return F.transform(names, lambda name: F.when(name != "", name))


def parse_records(chunks: DataFrame, names: Column) -> DataFrame:
    """Return one row per record, with its ``fields`` and the header ``positions`` of `names`.

    Positions are zero-based, with -1 for names missing from the header.
    """
    line = F.col("line")
    positions = F.transform(
        names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    # The last explode only blocks predicate pushdown, which would repeat the split for each filter.
    return (
        chunks.withColumn("header", header_names())
        .withColumn("positions", positions)
        .withColumn("line", F.explode(split_lines("text")))
        .filter(line != "")
        .withColumn("fields", F.explode(F.array(split_fields(line))))
        .drop("header", "text", "line")
    )


def value_at(position: str) -> str:
    """Return a SQL expression for the parsed field at `position`, null if empty or missing."""
    return f"nullif(get(fields, {position}), '')"


def field_at(index: int) -> str:
    """Return a SQL expression for the parsed value of the requested column name at `index`."""
    return value_at(f"get(positions, {index})")


def read_columns(
    chunks: DataFrame, columns: Sequence[str], origin: Sequence[str] = ()
) -> DataFrame:
    """Parse `columns` from each record as strings, preceded by its chunk's `origin` columns."""
    records = parse_records(chunks, F.lit(list(columns)))
    exprs = (f"{field_at(i)} AS {quoted(name)}" for i, name in enumerate(columns))
    return records.selectExpr(*origin, *exprs)
