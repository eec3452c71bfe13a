"""Shared helpers for corpus operators: deduplication by id, staging, size-bounded batching and per-document edits."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    isnotnull,
    length,
    lit,
    log2,
    make_valid_utf8,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedbrief.operators.joins import broadcast_if_small
from feedbrief.workspace import LoopState, materialize_as_table

# Target bytes of text per Python batch. A single long text can push a batch over this size.
BATCH_BYTES = 2 << 20

# Broadcast up to this many ids (8 MB) when filtering documents. Larger id sets use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000

_STAGING_CONF = {
    # Shuffle files are no longer needed once the result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches use off-heap memory in both the executor and its Python workers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum ``content`` value for each id.

    The duplicate check reads only the ids, so full rows are not shuffled when the ids are already unique.
    """
    valid_df = df.where(isnotnull(key))
    if valid_df.groupBy(key).count().where("count > 1").isEmpty():
        return valid_df
    packed_df = valid_df.select(key, content, struct("*").alias("row"))
    return (
        packed_df.groupBy(key)
        .agg(max_by("row", struct(content, to_json("row"))).alias("row"))
        .select("row.*")
    )


def materialize(df: DataFrame, target: str | LoopState) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory, clean up its shuffle files and return the stored result.

    ``target`` is either a label for a new table or a loop state, whose previous version is then discarded.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _STAGING_CONF}
    try:
        for name, value in _STAGING_CONF.items():
            conf.set(name, value)
        return (
            materialize_as_table(df, target)
            if isinstance(target, str)
            else target.advance(df)
        )
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def as_utf8_bytes(name: str = "text") -> Column:
    """Cast a text column to binary, keeping its name and treating null as empty."""
    return coalesce(col(name).cast("string"), lit("")).cast("binary").alias(name)


def as_valid_text(name: str = "text") -> Column:
    """Replace invalid UTF-8 in a text column with U+FFFD, keeping its name and treating null as empty."""
    return make_valid_utf8(as_utf8_bytes(name).cast("string")).alias(name)


def sorted_text_bytes(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` and binary ``text``, sorted within partitions so that retried tasks produce the same batches."""
    return docs.select(
        col("doc_id").cast("long"), as_utf8_bytes(), *extra_columns
    ).sortWithinPartitions("doc_id")


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(length(as_utf8_bytes()))).first()[0] or 0


def filter_documents_by_ids(
    docs: DataFrame, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the documents whose ``doc_id`` is in ``ids``, or exclude them if ``how`` is ``left_anti``."""
    filtered_df = docs.join(
        broadcast_if_small(ids.select("doc_id"), MAX_BROADCAST_IDS), "doc_id", how
    )
    return filtered_df.select(*map(_quote_identifier, docs.columns))


def uniform_by_id(key: str, seed: int = 0) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the row's id and the seed."""
    return shiftrightunsigned(xxhash64(col(key).cast("long"), lit(seed)), 11) / float(
        1 << 53
    )


def bounded_sample(df: DataFrame, key: str, n_rows: int, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` of the ``n_rows`` input rows by lowest id hash, independent of partitioning."""
    uniform_hash = uniform_by_id(key, seed=-1)
    oversample_fraction = (max_rows + 6 * math.sqrt(max_rows) + 20) / max(n_rows, 1)
    return (
        df.where(uniform_hash < oversample_fraction)
        .orderBy(uniform_hash)
        .limit(max_rows)
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    content: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices holding about ``batch_bytes`` of the ``content`` column."""
    for batch in batches:
        lengths = pc.binary_length(batch[content]).to_numpy()
        _, starts = np.unique(
            (np.cumsum(lengths) - lengths) // batch_bytes, return_index=True
        )
        for start, end in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def salts_per_bucket(
    df: DataFrame, bucket: str, load: Column, max_task_load: int
) -> DataFrame:
    """Return ``bucket`` and ``salts``, the number of salts needed to split the bucket into loads of at most ``max_task_load``."""
    return broadcast_if_small(
        df.groupBy(bucket).agg(ceil(F.sum(load) / max_task_load).alias("salts"))
    )


def is_top_frequency_within_budget(df: DataFrame, size: Column, budget: int) -> Column:
    """Return a predicate for the rows with the highest positive ``n_docs`` whose total ``size`` fits in ``budget``.

    The cutoff falls between two of at most 253 log-scale bins, which avoids sorting the rows or moving them to
    a single task.
    """
    log_bin = floor(4 * log2("n_docs"))
    bin_sizes = dict(
        sorted(
            df.groupBy(log_bin.alias("level")).agg(F.sum(size)).collect(), reverse=True
        )
    )
    over_budget_bins = (
        bin_id
        for bin_id, total in zip(bin_sizes, accumulate(bin_sizes.values()))
        if total > budget
    )
    return log_bin > next(over_budget_bins, -1)


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    name = "_result"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def edit_documents(
    docs: DataFrame,
    annotations: DataFrame,
    edit_fn: Callable[..., tuple],
    output_ddl: str,
) -> DataFrame:
    """Apply ``edit_fn`` to each document's text and annotations, adding the columns declared in ``output_ddl``.

    ``annotations`` has ``doc_id`` plus integer columns. ``edit_fn`` receives the text as bytes, followed by one
    array per integer column, in arbitrary row order. A document's annotation count is bounded by its length.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def apply_edits(texts: pa.Array, annotation_lists: pa.Array) -> pa.Array:
        fields = [field.to_numpy() for field in annotation_lists.flatten().flatten()]
        ends = np.cumsum(
            annotation_lists.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        spans = list(pairwise([0, *ends]))
        chunks, offset = [], 0
        for batch in rebatch_by_bytes([pa.record_batch({"text": texts})]):
            rows = zip(batch["text"].to_pylist(), spans[offset:])
            chunks.append(
                pa.array(
                    [
                        edit_fn(text, *(f[start:end] for f in fields))
                        for text, (start, end) in rows
                    ],
                    arrow_type,
                )
            )
            offset += batch.num_rows
        return pa.concat_arrays(chunks)

    temp_col = unused_column_name(docs)
    annotation = struct(*(name for name in annotations.columns if name != "doc_id"))
    annotations_by_doc = (
        annotations.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(annotation).alias(temp_col))
    )
    results = docs.join(annotations_by_doc, "doc_id", "left").withColumn(
        temp_col, apply_edits(as_utf8_bytes(), temp_col)
    )
    return results.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
