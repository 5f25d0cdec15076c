"""Read tables as streams and run checkpointed streaming queries."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wreckon.filesystem import join_path, list_names
from wreckon.schema import COLUMNS, build_string_schema
from wreckon.sources.files import locate_input, stream_parquet

# Late records are always accepted, so there is no watermark and state grows with the number of
# distinct records. RocksDB keeps state off-heap, and each batch uploads only its changelog.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_CHECKPOINT = "checkpoint"
_REVISION_COLUMNS = (
    "revision_id long, filed_at timestamp_ntz, received_at timestamp_ntz"
)

_start_lock = Lock()


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table's Parquet files from the data directory. The table may initially be empty."""
    if table_name == "unit_revisions":
        schema = f"{_REVISION_COLUMNS}, {build_string_schema(COLUMNS['units']).toDDL()}"
    else:
        schema = build_string_schema(COLUMNS[table_name])
    return stream_parquet(spark, locate_input(spark, data_dir, table_name), schema)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    job_dir: str,
    watch: str | None = None,
) -> None:
    """Process all new input since the checkpoint in `job_dir`, then stop.

    If `watch` is set to a trigger interval, such as ``"30 seconds"``, keep running instead.
    """
    if (entries := list_names(spark, job_dir)) and _CHECKPOINT not in entries:
        raise ValueError(
            f"{job_dir} has data but no checkpoint; a new stream would overwrite it."
        )
    trigger = {"processingTime": watch} if watch else {"availableNow": True}
    settings = dict(STATE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and the default of 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _start_lock, _apply_default_settings(spark, settings):
        query = writer.trigger(**trigger).start(
            checkpointLocation=join_path(job_dir, _CHECKPOINT)
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. A query copies them at startup."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
