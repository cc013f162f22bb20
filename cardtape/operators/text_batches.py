"""Pass long text values to Python workers in batches whose size is independent of table size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = 2**22
SLICE_BYTES = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run `mapInArrow` on wide rows, limiting the memory held by JVM buffers and idle workers.

    Sets the session's Arrow batch byte limit unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)

    def run_and_release(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(run_and_release, schema)


def slices(
    batches: Iterable[pa.RecordBatch], text: int | str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most `slice_bytes` of text plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[text]).fill_null(0).to_numpy()
        offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        boundaries = np.flatnonzero(np.diff(offsets // slice_bytes, prepend=-1))
        for start, stop in pairwise([*boundaries, len(batch)]):
            yield batch.slice(start, stop - start)
