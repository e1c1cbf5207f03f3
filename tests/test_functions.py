"""Column expressions, on edge cases and against plain Python."""

from __future__ import annotations

import math
import re
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from gridlens.functions import bands, numbers, statistics, text, times, units
from gridlens.periods import DateWindow, TimeRange
from tests.awkward_landing import INVALID_TIMESTAMPS
from tests.builders import at, make_df, collect_rows


def apply_column_function(spark, function, values, kind="string") -> list:
    rows = make_df(spark, f"value {kind}", *[(value,) for value in values])
    return [
        result
        for (result,) in collect_rows(
            rows.select(function(col("value")).alias("result"))
        )
    ]


def parse_timestamp_in_python(spelling: str) -> datetime | None:
    spelling = spelling.strip()
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d)?(Z|[+-]\d\d(:[0-5]\d)?)?)?",
        spelling,
        re.ASCII,
    ):
        return None
    try:
        instant = datetime.fromisoformat(spelling)
    except ValueError:
        return None
    instant = instant if instant.tzinfo else instant.replace(tzinfo=UTC)
    return instant if abs(instant.utcoffset()) <= timedelta(hours=18) else None


def test_every_spelling_of_an_instant_reads_alike(spark):
    spellings = [
        "2025-06-01",
        "2025-06-01T00:00",
        "2025-06-01 00:00:00",
        "2025-06-01T00:00Z",
        "2025-06-01T02:00:00+02:00",
        "2025-06-01 02:00+02",
        "2025-05-31T23:30:00-00:30",
        "\u00a0\t2025-06-01T05:45:00+05:45\n",
    ]
    assert set(apply_column_function(spark, times.parse_instant, spellings)) == {
        at("2025-06-01")
    }


def test_unreadable_times_are_null(spark):
    assert set(
        apply_column_function(spark, times.parse_instant, INVALID_TIMESTAMPS)
    ) == {None}


def test_damaged_times_read_as_in_python(spark):
    # Made-up times, each damaged in every position by every character that means something in a time.
    damaged = [
        whole[:position] + character + whole[position + removed :]
        for whole in (
            "2024-02-29T23:59:59+01:00",
            "2026-10-10 10:10:10-05",
            "2026-01-31T00:00",
            "2026-01-01T00:00:00Z",
        )
        for position in range(len(whole) + 1)
        for character in ("", *"0169-+:. TZx\u00a0٣")
        for removed in (0, 1, 2, 30)
    ]
    parsed = apply_column_function(spark, times.parse_instant, damaged)
    assert [
        (spelling, ts)
        for spelling, ts in zip(damaged, parsed)
        if ts != parse_timestamp_in_python(spelling)
    ] == []


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(
            datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
        ),
        min_size=30,
    )
)
def test_calendar_fields_agree_with_python(spark, instants):
    def fields(ts):
        parts = (
            times.hour_start,
            times.hour_of_day,
            times.utc_day,
            times.week_start,
            times.month_start,
        )
        return struct(*[part(ts).alias(part.__name__) for part in parts])

    assert [
        tuple(row.values())
        for row in apply_column_function(spark, fields, instants, "timestamp")
    ] == [
        (
            ts.replace(minute=0, second=0, microsecond=0),
            ts.hour,
            ts.date(),
            ts.date() - timedelta(days=ts.weekday()),
            ts.date().replace(day=1),
        )
        for ts in instants
    ]


def test_numbers_are_finite_decimal_text(spark):
    readable = {
        "12": 12.0,
        "5.": 5.0,
        "\u00a0-.5e1\t": -5.0,
        "+0012.50": 12.5,
        "1" * 30: float("1" * 30),
    }
    assert apply_column_function(spark, numbers.parse_number, readable) == list(
        readable.values()
    )
    others = [
        None,
        "",
        "NA",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "1e999",
        "9" * 400,
        "1,5",
        "1.2.3",
        ".",
    ]
    assert set(apply_column_function(spark, numbers.parse_number, others)) == {None}


def test_whole_numbers_keep_all_64_bits(spark):
    cases = {
        "0123": 123,
        " 123.0 ": 123,
        "1.23e2": 123,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.5": None,
    }
    assert apply_column_function(spark, numbers.parse_whole_number, cases) == list(
        cases.values()
    )


def test_nan_and_infinity_are_missing_but_zero_and_negatives_are_not(spark):
    values = [math.nan, math.inf, -math.inf, None, 0.0, -1.0]
    assert apply_column_function(spark, numbers.finite, values, "double") == [
        None,
        None,
        None,
        None,
        0.0,
        -1.0,
    ]


def test_only_lf_and_crlf_end_a_line(spark):
    assert apply_column_function(
        spark, text.lines_of, ["\ufeff\na\r\n\r\nb\rc\x85d\n \n", ""]
    ) == [["a", "b\rc\x85d", " "], []]


def test_each_encoding_is_recognised_and_decoded(spark):
    contents = [
        "Liège €".encode(),
        "Liège €".encode("cp1252"),
        b"Li\xe8ge \x80\x81",
        None,
    ]
    assert apply_column_function(spark, text.encoding_of, contents, "binary") == [
        "utf-8",
        "cp1252",
        "latin-1",
        None,
    ]
    texts = apply_column_function(
        spark,
        lambda content: text.decode_bytes(content, text.encoding_of(content)),
        contents,
        "binary",
    )
    assert texts == ["Liège €", "Liège €", "Liège \x80\x81", None]


def test_bands_include_their_lower_limit(spark):
    assert apply_column_function(
        spark, bands.demand_band, [5999, 6000, 7000, None], "double"
    ) == ["green", "yellow", "red", None]
    assert apply_column_function(
        spark, bands.score_band, [0.19, 0.2, 0.3, None], "double"
    ) == ["red", "yellow", "green", None]
    advice = apply_column_function(
        spark,
        lambda ratio: bands.buy_label(bands.buy_flag(ratio)),
        [0.2999, 0.3, None],
        "double",
    )
    assert advice == ["no", "yes", "no"]


def test_units_ignore_case_and_refuse_other_pairs(spark):
    pairs = [("KW", "mw"), ("MW", "kW"), ("m/s", "KM/H"), ("km/h", "m/s"), (None, "mw")]
    converted = make_df(spark, "a string, b string", *pairs).select(
        units.convert(lit(2500.0), col("a"), col("b"))
    )
    assert collect_rows(converted) == [(2.5,), (2_500_000,), (9000,), (None,), (None,)]


def test_correlation_of_a_constant_side_is_null(spark):
    rows = make_df(spark, "x double, y double", (0.3, 1), (0.1 + 0.2, 2))
    assert rows.agg(statistics.correlation(col("x"), col("y"))).first()[0] is None


def test_a_date_window_holds_its_last_day_whole(spark):
    window = DateWindow(date(2025, 3, 1), date(2025, 3, 2))
    instants = [
        at("2025-02-28 23:59:59"),
        at("2025-03-01"),
        at("2025-03-02 23:45"),
        at("2025-03-03"),
    ]
    assert apply_column_function(spark, window.holds, instants, "timestamp") == [
        False,
        True,
        True,
        False,
    ]
    assert all(
        apply_column_function(
            spark, DateWindow(start=date(2030, 1, 1)).holds, instants, "timestamp"
        )
    )


def test_reversed_periods_are_refused():
    with pytest.raises(ValueError, match="reversed"):
        DateWindow(date(2025, 3, 2), date(2025, 3, 1))
    with pytest.raises(ValueError, match="reversed"):
        TimeRange(at("2025-03-02"), at("2025-03-01"))
