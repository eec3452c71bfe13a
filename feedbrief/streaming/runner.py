"""Shared utilities for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feedbrief.operators.frames import conform_to_schema
from feedbrief.schemas import LONG, build_schema
from feedbrief.sinks.table import PartitionedTable
from feedbrief.workspace import cached

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Call ``handler(batch_df, batch_id)`` with the changed rows of each micro-batch.

    The batch is cached so that streaming state is updated only once, however often the handler reads it.
    Spark disables adaptive query execution (AQE) for stateful streams; it is re-enabled for the handler's
    jobs, which rely on it to handle skewed keys.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        conf = batch_df.sparkSession.conf
        previous_aqe_setting = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, "true")
        try:
            with cached(batch_df):
                handler(batch_df, batch_id)
        finally:
            conf.set(_AQE_ENABLED_KEY, previous_aqe_setting)

    return stream.writeStream.outputMode("update").foreachBatch(run_batch)


def deduplicate_stream(stream: DataFrame, key: Column) -> DataFrame:
    """Emit one row per key, in the batch where the key first appears, choosing the smallest row in column order.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an aggregation combines
    them map-side first. A batch's timestamp is fixed, even on replay, so a key in this batch is new if and
    only if it has not been seen with another timestamp. Use with :func:`for_each_batch`.
    """
    timestamped_df = stream.select(
        key.alias("key"), struct("*").alias("row"), current_timestamp().alias("batch")
    )
    aggregated_df = timestamped_df.groupBy("key").agg(
        F.min("row").alias("row"), (F.min("batch") == F.max("batch")).alias("new")
    )
    return aggregated_df.filter("new").select("row.*")


class BatchLog:
    """A table partitioned by batch ID. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._schema = schema
        self._table = PartitionedTable(
            spark, path, build_schema(schema, batch_id=LONG), "batch_id"
        )

    def record(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch's rows to its partition, rebalancing to avoid small files."""
        self._table.overwrite_partition(
            batch_id, conform_to_schema(df, self._schema).hint("rebalance")
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the rows of all batches, or only those with a batch ID less than ``before``."""
        df = self._table.read()
        return (df if before is None else df.filter(col("batch_id") < before)).drop(
            "batch_id"
        )


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process everything that has arrived since the last run with this checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()
