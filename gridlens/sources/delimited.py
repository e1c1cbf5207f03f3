"""Parsing for delimited files stored as strings in a column, each with its own header.

Spark's CSV reader applies one header to all files by position, which silently misassigns values when the
column order changes. Here each line is paired with its own file's header. Quotes are treated as literal text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from gridlens.functions.text import lines_of, trimmed
from gridlens.operators.columns import evaluate_once
from gridlens.operators.ranking import latest_per_group

# Supported delimiters, in tie-breaking order.
DELIMITERS = {"semicolon": ";", "comma": ",", "tab": "\t", "pipe": "|"}
FILE_VERSION_COLUMNS = ("fetched_at", "file_id")

_BYTES_PER_CELL = 8


def get_latest_files(files_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest successful fetch of each file. Failed fetches have a null `csv_text` and are ignored."""
    return latest_per_group(
        files_df.filter(col("csv_text").isNotNull()), key_columns, FILE_VERSION_COLUMNS
    )


def estimate_cell_count() -> Column:
    """Estimate the number of cells in a file, for sizing tasks before parsing."""
    return octet_length("csv_text") / _BYTES_PER_CELL


def split_files(files_df: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Replace `csv_text` with `delimiter`, `header` (the trimmed column names) and `lines` (the data lines).

    If no delimiter is given, each file uses the most frequent one in its header line.
    """
    header_line = get("lines", 0)
    header = transform(_split_cells(header_line), trimmed)
    return (
        files_df.withColumn("lines", evaluate_once(lines_of(col("csv_text"))))
        .withColumn(
            "delimiter", lit(delimiter) if delimiter else _detect_delimiter(header_line)
        )
        .withColumns(
            {
                "header": coalesce(header, array().cast("array<string>")),
                "lines": F.slice("lines", 2, size("lines")),
            }
        )
        .drop("csv_text")
    )


def explode_data_lines(split_df: DataFrame) -> DataFrame:
    """Explode the output of `split_files` to one row per data line, with a 1-based `line_no` and its `cells`."""
    return (
        split_df.select("*", posexplode("lines").alias("line_no", "line"))
        .withColumns(
            {"line_no": col("line_no") + 1, "cells": _split_cells(col("line"))}
        )
        .drop("lines", "line")
    )


def position_of(name: Column | str) -> Column:
    """Return the 0-based index of the first header field with this name, or -1 if it is missing."""
    return (array_position("header", name) - 1).cast("int")


def cell_at(position: Column | int) -> Column:
    """Return the cell at `position`, or null if the line is too short or the header field is missing."""
    return get("cells", position)


def delimiter_name(delimiter: Column) -> Column:
    return coalesce(
        *[when(delimiter == char, name) for name, char in DELIMITERS.items()]
    )


def _split_cells(line: Column) -> Column:
    pattern = when(col("delimiter") == "|", r"\|").otherwise(col("delimiter"))
    return split(line, pattern)


def _detect_delimiter(line: Column) -> Column:
    """Return the most frequent delimiter in `line`, i.e. the one whose removal leaves the shortest string."""
    candidates = [
        struct(
            length(replace(line, lit(char))).alias("rest"),
            lit(preference).alias("preference"),
            lit(char).alias("mark"),
        )
        for preference, char in enumerate(DELIMITERS.values())
    ]
    return least(*candidates)["mark"]
