"""Batch and streaming readers for Parquet tables with a fixed schema."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedbrief.operators.frames import conform_to_schema

_MIN_FILE_ROWS = 2000


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder, partitioned or not."""
    return spark.read.schema(schema).parquet(path)


def read_table_repartitioned(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning across all cores if it would use fewer than half."""
    df = read_table(spark, path, schema)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )


def read_lookup_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a manually maintained lookup table, such as the keywords, from CSV with a header or from Parquet."""
    if not path.endswith(".csv"):
        return read_table(spark, path, schema)
    csv_df = spark.read.csv(path, header=True, escape='"')
    if schema.names[0] not in csv_df.columns:
        raise ValueError(
            f"{path} needs a header line with the columns {', '.join(schema.names)}."
        )
    return conform_to_schema(csv_df, schema)


def require_columns(df: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` if any column of ``schema`` is missing from ``df`` or has a different type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError("The table has the wrong schema: " + "; ".join(mismatches))


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive in a folder as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    staging_path: str,
    num_batches: int,
) -> DataFrame:
    """Replay a stored table as a stream of about ``num_batches`` micro-batches, to backfill a streaming job.

    File streams advance by whole files. A table with enough files is read in place; otherwise it is
    first rewritten as smaller files in the new folder ``staging_path``.
    """
    df = read_table(spark, path, schema)
    if len(df.inputFiles()) < max(num_batches, 2):
        rows_per_batch = math.ceil(df.count() / num_batches)
        files_per_batch = min(
            spark.sparkContext.defaultParallelism, 1 + rows_per_batch // _MIN_FILE_ROWS
        )
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        ).parquet(staging_path)
        path = staging_path
        df = read_table(spark, staging_path, schema)
    return stream_table(
        spark, path, schema, max(1, math.ceil(len(df.inputFiles()) / num_batches))
    )
