"""Schema-driven projections: cleaning headers, flattening structs and validating required columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import NumericType, StructType


def quoted(name: str) -> str:
    """Backtick-quote an identifier so that Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    Catalyst's predicate pushdown inlines the expression into downstream filters, which would parse every
    row twice. A filter cannot be pushed below the generator that produces its column.
    """
    return explode(array(expression))


def clean_csv_header(header: str) -> str:
    return header.strip().strip('"').lower().replace(" ", "_")


def clean_json_name(name: str) -> str:
    return name.lower().replace(".", "_").replace(" ", "_")


def rename_columns(df: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    """Apply `rename_fn` to every column name, raising `ValueError` if the new names collide."""
    names = [rename_fn(name) for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(f"columns collide after cleaning: {', '.join(collisions)}")
    return df.toDF(*names)


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into top-level columns with normalized names. Arrays are left unchanged."""

    def iter_leaf_columns(
        schema: StructType, path: tuple[str, ...]
    ) -> Iterator[Column]:
        for field in schema:
            field_path = (*path, field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(field.dataType, field_path)
            else:
                yield col(".".join(map(quoted, field_path))).alias("_".join(field_path))

    return rename_columns(df.select(*iter_leaf_columns(df.schema, ())), clean_json_name)


def numeric_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, NumericType)]


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
