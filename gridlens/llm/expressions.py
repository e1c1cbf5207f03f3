"""Array expressions for per-row text processing without a shuffle or a Python worker."""

from __future__ import annotations

import json
import operator
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    crc32,
    from_json,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Used directly in a lambda, it would be evaluated per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def index_range(start: Column | int, end: Column) -> Column:
    """Return an array of the integers from `start` (inclusive) to `end` (exclusive)."""
    return when(end > start, sequence(lit(start), end - 1)).otherwise(F.array())


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an integer array with an associative `combine` (addition by default).

    Spark arrays are immutable, so this doubles the stride over log n passes instead of appending n times.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        passes = index_range(0, ceil(log2(size(array) + 1)).cast("int"))
        return aggregate(
            transform(passes, lambda power: F.pow(2, power).cast("int")),
            array,
            scan_step,
        )

    return let(values.cast("array<int>"), scan)


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal, such as model weights, that is a single value in the query plan regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)


def make_lookup(
    table: Mapping[str, Any], value_type: str
) -> Callable[[Column], Column]:
    """Return a function that looks up a string key in a constant table, returning null for missing keys.

    Spark map lookups are linear scans, so the entries are hashed into buckets of about one entry each.
    """
    buckets: list[dict[str, Any]] = [{} for _ in range(len(table) + 1)]
    for key, value in table.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    maps = nested_literal(buckets, f"array<map<string,{value_type}>>")
    return lambda key: maps[(crc32(key.cast("binary")) % len(buckets)).cast("int")][key]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns, replacing existing columns with the same name."""
    temp_name = "_" * (max(map(len, df.columns)) + 1)
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)
