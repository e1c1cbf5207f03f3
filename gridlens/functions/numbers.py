"""Expressions that parse numeric strings and treat NaN and infinity as missing."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from gridlens.functions.text import SPACE, trimmed

_NUMBER_PATTERN = rf"\A{SPACE}*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?{SPACE}*\z"
# Fast path: nearly all values match these patterns and need no trimming or overflow check.
_PLAIN_NUMBER_PATTERN = r"\A\d{1,18}+\.?+\d{0,18}+\z"
_PLAIN_INTEGER_PATTERN = r"\A\d{1,18}+\z"


def is_finite(value: Column) -> Column:
    """Check that a value is finite, using comparisons that support Parquet predicate pushdown.

    Spark orders NaN above infinity, so NaN is excluded too.
    """
    return (value > -math.inf) & (value < math.inf)


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double. A plain cast would also accept `NaN`, `1d` and `0x1p3`."""
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double")).when(
        text.rlike(_NUMBER_PATTERN), finite(trimmed(text).try_cast("double"))
    )


def parse_whole_number(text: Column) -> Column:
    """Parse an integer-valued decimal string as a bigint: `0123`, `123.0` and `1.23e2` all return 123."""
    decimal_value = trimmed(text).try_cast("decimal(38,19)")
    return when(text.rlike(_PLAIN_INTEGER_PATTERN), text.try_cast("bigint")).when(
        text.rlike(_NUMBER_PATTERN) & (decimal_value % 1 == 0),
        decimal_value.try_cast("bigint"),
    )


def sum_skipping_nulls(values: Iterable[Column | str]) -> Column:
    """Sum columns row-wise, treating nulls as zero. An all-null row sums to 0."""
    return reduce(operator.add, (coalesce(value, lit(0.0)) for value in values))
