"""General-purpose DataFrame helpers."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    isnotnull,
    lead,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing later filters on it from being pushed down.

    Predicate pushdown copies the projected expression into the filter, evaluating it twice. Spark
    does not do that for generator output, so wrapping the value in ``explode`` evaluates it once.
    """
    return df.withColumn(name, explode(array(value)))


def explode_failed_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return each row once per failed check, named in ``fault``. A check fails when its condition is true."""
    failed_checks = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    return df.withColumn("fault", explode(failed_checks)).where(isnotnull("fault"))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the schema's columns, filling missing ones with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_cols else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)


def coalesce_by_row_count(
    df: DataFrame, n_rows: int, rows_per_partition: int
) -> DataFrame:
    """Coalesce to the number of partitions ``n_rows`` need, or to the default parallelism if that is higher.

    This avoids writing small files in loops whose data shrinks with each iteration.
    """
    return df.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_rows / rows_per_partition),
        )
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fill_missing_dates(
    df: DataFrame, date_col: str, by: Sequence[str] = (), step_days: int = 1
) -> DataFrame:
    """Add a row of nulls for every missing date between a group's first and last date.

    The input has one row per group and date, so the date range bounds the size of each window partition.
    """
    next_date = lead(date_col).over(Window.partitionBy(*by).orderBy(date_col))
    gap_end = coalesce(date_sub(next_date, step_days), col(date_col))
    dates = sequence(date_col, "_gap_end", expr(f"INTERVAL {step_days} DAYS"))
    exploded_df = df.withColumn("_gap_end", gap_end).withColumn("_date", explode(dates))
    is_original = col("_date") == col(date_col)
    value_cols = [
        when(is_original, col(name)).alias(name)
        for name in df.columns
        if name not in (*by, date_col)
    ]
    return exploded_df.select(*by, col("_date").alias(date_col), *value_cols)
