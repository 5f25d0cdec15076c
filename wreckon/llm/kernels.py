"""Apply Arrow and NumPy kernels to a column in slices to keep task memory bounded."""

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wreckon.llm.arrays import batch_segments, unpack

Kernel = Callable[[pa.Array], pa.Array]

# A kernel's intermediate arrays are tens of times larger than its input slice.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_kernel(
    kernel_factory: Callable[[], Kernel], column: Column, return_type: str
) -> Column:
    """Apply a kernel as an Arrow UDF, returning one result per non-null string or binary value.

    Values are never split across slices. Each task creates its kernel lazily on the first batch,
    so the kernel can hold lookup tables and caches.

    Spark defaults to 64 MB batches, and the JVM and Python worker each hold several copies. To
    limit memory use, the session's batch size is set to `SLICE_BYTES` unless already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            # A batch includes the row that crosses its size limit. Allow headroom so that this row
            # does not need a separate slice.
            for start, end in batch_segments(
                unpack(batch)[1], SLICE_BYTES + SLICE_BYTES // 4
            ):
                yield kernel(batch[start:end])
        # Python workers are reused, so release this task's memory back to the OS.
        kernel = None
        gc.collect()
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(column)
