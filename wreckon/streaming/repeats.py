"""Stream deduplication with no time limit between duplicates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key, using all columns if no keys are given.

    Streaming ``dropDuplicates`` shuffles all rows with the same key to one task. Each Arrow batch
    is deduplicated first, so a row with millions of duplicates does not cause partition skew.
    """
    key_columns = list(keys or stream.columns)

    def deduplicate_batches(batches):
        for batch in batches:
            indexed = pa.table(batch.select(key_columns)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(key_columns, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_columns
    )
