"""Column expressions for unit conversion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when


def w_to_kw(watts: Column) -> Column:
    return watts / 1000


def kw_to_mw(kilowatts: Column) -> Column:
    return kilowatts / 1000


def mw_to_kw(megawatts: Column) -> Column:
    return megawatts * 1000


def mw_to_w(megawatts: Column) -> Column:
    return megawatts * 1_000_000


def ms_to_kmh(metres_per_second: Column) -> Column:
    return metres_per_second * 3.6


# Conversions that users can request, keyed by (source unit, target unit).
CONVERSIONS: dict[tuple[str, str], Callable[[Column], Column]] = {
    ("kw", "mw"): kw_to_mw,
    ("mw", "kw"): mw_to_kw,
    ("m/s", "km/h"): ms_to_kmh,
}


def convert(amount: Column, from_unit: Column, to_unit: Column) -> Column:
    """Convert between the units named in each row (case-insensitive); return null for unsupported pairs."""
    source = lower(from_unit)
    target = lower(to_unit)
    return coalesce(
        *[
            when((source == src) & (target == dst), converter(amount))
            for (src, dst), converter in CONVERSIONS.items()
        ]
    )


def is_convertible(from_unit: Column, to_unit: Column) -> Column:
    return convert(lit(1.0), from_unit, to_unit).isNotNull()


def normalize_to_kw(value: Column, ts: Column, unit_change_ts: Column) -> Column:
    """Normalize readings to kW for a meter that switched from kW to W at `unit_change_ts`."""
    return value / when(ts >= unit_change_ts, 1000).otherwise(1)
