"""Parse the municipality register, which maps municipality codes to names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    min_by,
    octet_length,
    struct,
    when,
)

from gridlens.functions.numbers import parse_whole_number
from gridlens.functions.text import decode_bytes, encoding_of, trimmed
from gridlens.operators.columns import evaluate_once
from gridlens.sources.delimited import (
    cell_at,
    explode_data_lines,
    position_of,
    split_files,
)

# The headers of the register's code and name columns.
CODE_HEADER = "Code NIS"
NAME_HEADER = "Administratieve eenheden"

BROADCAST_THRESHOLD_BYTES = 16 * 2**20


def parse_register_lines(files: DataFrame) -> DataFrame:
    """Decode each file using its detected encoding and return the raw code and name from every line."""
    decoded_df = files.withColumn("encoding", encoding_of(col("csv_bytes"))).select(
        "file_name",
        "encoding",
        decode_bytes(col("csv_bytes"), col("encoding")).alias("csv_text"),
    )
    return explode_data_lines(split_files(decoded_df, "|")).select(
        "file_name",
        "line_no",
        "encoding",
        _null_if_empty(cell_at(position_of(CODE_HEADER))).alias("code_text"),
        _null_if_empty(cell_at(position_of(NAME_HEADER))).alias("name_text"),
    )


def municipality_lookup(files: DataFrame) -> DataFrame:
    """Return one name per numeric code, keeping the first occurrence by file name and line number."""
    first_name = min_by("name_text", struct("file_name", "line_no"))
    return (
        parse_register_lines(files)
        .withColumn("code", evaluate_once(parse_whole_number(col("code_text"))))
        .filter(col("code").isNotNull())
        .groupBy("code")
        .agg(first_name.alias("municipality"), count("*").alias("line_count"))
        .withColumn("municipality", _null_if_empty(trimmed(col("municipality"))))
    )


def build_join_lookup(
    files: DataFrame, max_broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Return the lookup with a broadcast hint if the register files are small, or a sort-merge join hint otherwise."""
    total_bytes = files.agg(F.sum(octet_length("csv_bytes"))).first()[0] or 0
    lookup = municipality_lookup(files)
    return (
        broadcast(lookup)
        if total_bytes <= max_broadcast_bytes
        else lookup.hint("merge")
    )


def _null_if_empty(text: Column) -> Column:
    return when(text != "", text)
