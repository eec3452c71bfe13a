"""Merge articles into daily files whose schemas vary by desk and date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from feedbrief.functions.columns import ColumnOrName, or_empty
from feedbrief.functions.times import format_date_time
from feedbrief.operators.frames import union_all
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.ranking import keep_first
from feedbrief.plans.store import get_arrival_order_columns
from feedbrief.schemas import ARTICLE_CSV_COLUMNS

# Key columns that identify a daily file.
DESK_FILE_KEY = ["folder", "file_date"]

# The sections of a merged file, in output order.
_HEADER, _EXISTING, _NEW = range(3)


def to_new_records(articles: DataFrame, tz: str) -> DataFrame:
    """Convert routed articles to the six standard ``fields``, with a ``place`` key that sorts after existing records."""
    sort_key = struct(
        lit(_NEW).alias("section"),
        lit(0).cast("long").alias("row_no"),
        *get_arrival_order_columns(articles),
    )
    formatted = articles.withColumns(format_date_time("published_at", tz))
    return formatted.select(
        *DESK_FILE_KEY,
        sort_key.alias("place"),
        array(*ARTICLE_CSV_COLUMNS.values()).alias("fields"),
    )


def resolve_file_layouts(
    targets: DataFrame, existing: DataFrame, standard_first: bool
) -> DataFrame:
    """Resolve the merged ``header`` and custom columns (``own_columns``) for each target file and ``version``.

    ``reason`` is set if the file is unreadable. ``existing`` holds the parsed targets with all their columns.
    Existing columns keep their order and missing standard columns are appended, unless ``standard_first`` puts
    the six standard columns first. If a standard name appears twice, the second is treated as a custom column.
    ``from_existing`` and ``from_new`` give each output column's index in an existing or new record, or -1 if absent.
    """
    parsed = existing.groupBy(*DESK_FILE_KEY).agg(
        F.max("header").alias("old"), F.max(_unreadable_reason()).alias("reason")
    )
    reason = when(~col("is_file"), "it is a folder").otherwise(col("reason"))
    files = targets.join(parsed, DESK_FILE_KEY, "left").withColumns(
        {"old": coalesce("old", array()), "reason": reason}
    )

    def build_column_mapping(name: Column, from_existing: Column) -> Column:
        is_first_occurrence = array_position("old", name) - 1 == from_existing
        from_new = when(
            is_first_occurrence,
            array_position(lit(list(ARTICLE_CSV_COLUMNS)), name) - 1,
        ).otherwise(-1)
        indices = from_existing.cast("int").alias("from_existing"), from_new.cast(
            "int"
        ).alias("from_new")
        return struct(name.alias("name"), *indices)

    existing_columns = transform("old", build_column_mapping)
    standard_columns = transform(
        lit(list(ARTICLE_CSV_COLUMNS)),
        lambda name: build_column_mapping(name, array_position("old", name) - 1),
    )
    custom_columns = F.filter(existing_columns, lambda mapping: mapping["from_new"] < 0)
    missing_columns = F.filter(
        standard_columns, lambda mapping: mapping["from_existing"] < 0
    )
    columns = (
        concat(standard_columns, custom_columns)
        if standard_first
        else concat(existing_columns, missing_columns)
    )
    is_readable = isnull("reason")
    return files.withColumn("columns", columns).select(
        *DESK_FILE_KEY,
        "version",
        "reason",
        when(is_readable, custom_columns["name"]).alias("own_columns"),
        col("columns.name").alias("header"),
        "columns.from_existing",
        "columns.from_new",
    )


def merge_records(
    layouts: DataFrame, existing: DataFrame, new_records: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge existing and new records for each readable file, keeping the first record per ``keys``.

    Returns ``fields`` and the ``place`` sort key for each file's header and deduplicated records.
    """
    layouts = layouts.filter(isnull("reason"))
    exploded = existing.select(
        *DESK_FILE_KEY, "first_row", posexplode("records").alias("row", "fields")
    )
    sort_key = struct(
        lit(_EXISTING).alias("section"), (col("first_row") + col("row")).alias("row_no")
    )
    all_records = union_all(
        new_records, exploded.select(*DESK_FILE_KEY, sort_key.alias("place"), "fields")
    )

    source_indices = when(col("place.section") == _NEW, col("from_new")).otherwise(
        col("from_existing")
    )
    aligned = skew_safe_join(
        all_records,
        layouts.select(*DESK_FILE_KEY, "from_existing", "from_new"),
        DESK_FILE_KEY,
        "inner",
    )
    aligned = aligned.withColumn("fields", _select_fields("fields", source_indices))
    key_indices = (
        array_position("from_new", list(ARTICLE_CSV_COLUMNS.values()).index(key)) - 1
        for key in keys
    )
    keyed = aligned.select(
        *DESK_FILE_KEY,
        "place",
        "fields",
        _select_fields("fields", array(*key_indices)).alias("key"),
    )

    header_sort_key = struct(lit(_HEADER).alias("section")).alias("place")
    headers = layouts.select(
        *DESK_FILE_KEY, header_sort_key, col("header").alias("fields")
    )
    return union_all(
        keep_first(keyed, ["key", *DESK_FILE_KEY], ["place"]).drop("key"), headers
    )


def _unreadable_reason() -> Column:
    return when(col("outcome") == "unreadable", col("reason"))


def _select_fields(fields: ColumnOrName, indices: Column) -> Column:
    return transform(indices, lambda index: or_empty(get(fields, index.cast("int"))))
