"""Helpers that limit Python worker memory when each row holds a whole file or document."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched

import pyarrow as pa
from pyspark.sql import SparkSession

# Target Arrow batch size for files sent to and from Python workers. Only a single larger file exceeds it.
BATCH_BYTES = 2 << 20

_MAX_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to :data:`BATCH_BYTES` for actions run inside this context."""
    previous_limit = spark.conf.get(_MAX_BYTES)
    spark.conf.set(_MAX_BYTES, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BYTES, previous_limit)


def build_arrow_array(
    values: Iterable[object], arrow_type: pa.DataType, chunk_size: int
) -> pa.Array:
    """Build one Arrow array, converting ``chunk_size`` values at a time since Python objects use far more memory."""
    arrays = [pa.array(chunk, arrow_type) for chunk in batched(values, chunk_size)]
    return pa.concat_arrays(arrays) if arrays else pa.array([], arrow_type)
