"""Helpers for reading the tables in a corpus folder, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wreckon.filesystem import join_path
from wreckon.operators.frames import estimate_size_bytes

# Default Parquet row group size. Spark cannot split a row group across tasks.
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame with fewer input files than cores; return others unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df) < ROW_GROUP_BYTES
        and 0 < len(df.inputFiles()) < parallelism
    ):
        return df.repartition(parallelism)
    return df
