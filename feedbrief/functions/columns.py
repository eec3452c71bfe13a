"""Small general-purpose column helpers."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    nullif,
    pmod,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

ColumnOrName = Column | str


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression at every reference, and once per element inside a
    higher-order array function.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def array_value_counts(values: ColumnOrName) -> Column:
    """Return an array's distinct elements as sorted ``(value, count)`` structs. Assumes no null elements."""

    def run_length_encode(sorted_values: Column) -> Column:
        def to_value_counts(run_ends: Column) -> Column:
            run_lengths = transform(
                run_ends, lambda end, i: end - coalesce(get(run_ends, i - 1), lit(-1))
            )
            return zip_with(
                run_ends,
                run_lengths,
                lambda end, n: struct(
                    sorted_values[end].alias("value"), n.alias("count")
                ),
            )

        run_ends = transform(
            sorted_values,
            lambda value, i: when(~value.eqNullSafe(get(sorted_values, i + 1)), i),
        )
        return let(array_compact(run_ends), to_value_counts)

    return let(sort_array(values), run_length_encode)


def collection_literal(value: object, data_type: str) -> Column:
    """Convert a list or dict to a single literal, without building an expression per element."""
    return from_json(lit(json.dumps(value, ensure_ascii=False)), data_type)


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null, so that counts and joins ignore it."""
    return nullif(text, lit(""))


def digest(*values: ColumnOrName) -> Column:
    """Return a 32-byte SHA-256 hash of values that are too long to use directly as a key."""
    fields = [concat(value).alias(str(i)) for i, value in enumerate(values)]
    return unhex(sha2(to_json(struct(*fields)), 256))


def hash_bucket(value: ColumnOrName, num_buckets: int) -> Column:
    """Hash a key to its storage partition, from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(value), lit(num_buckets))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding down for negative numbers too."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
