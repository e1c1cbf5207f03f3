"""Detect feature drift between recent weather and a model's training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    when,
)

BIN_WIDTHS = {"global_wm2": 100, "wind_kmh": 5}
NUM_BINS = 10
# Conventional population stability index (PSI) threshold for a large distribution shift.
PSI_THRESHOLD = 0.25


def compute_psi(
    features_df: DataFrame,
    is_recent: Column,
    feature_names: Sequence[str] = tuple(BIN_WIDTHS),
    threshold: float = PSI_THRESHOLD,
) -> DataFrame:
    """Compute the population stability index between recent and reference hours, per zone and feature.

    Add-one smoothing prevents empty bins from making the index infinite.
    """

    def bin_feature(name: str) -> Column:
        # Round first so floating-point error cannot push a mean on a bin edge into the lower bin.
        raw_bin = floor(F.round(name, 6) / BIN_WIDTHS[name])
        clipped_bin = least(greatest(raw_bin, lit(0)), lit(NUM_BINS - 1))
        return struct(
            lit(name).alias("feature"),
            when(col(name).isNotNull(), clipped_bin).alias("bin"),
        )

    def compute_psi_term(reference_count: Column, recent_count: Column) -> Column:
        reference_share = (reference_count + 1) / (col("reference_hours") + NUM_BINS)
        recent_share = (recent_count + 1) / (col("recent_hours") + NUM_BINS)
        return (recent_share - reference_share) * log(recent_share / reference_share)

    feature_window = Window.partitionBy("zone_id", "feature")
    empty_bins_psi = (NUM_BINS - count("*")) * compute_psi_term(lit(0), lit(0))
    return (
        features_df.select(
            "zone_id",
            is_recent.alias("is_recent"),
            inline(array(*map(bin_feature, feature_names))),
        )
        .filter(col("bin").isNotNull())
        .groupBy("zone_id", "feature", "bin")
        .agg(
            count_if(~col("is_recent")).alias("earlier"),
            count_if("is_recent").alias("recent"),
        )
        .withColumns(
            {
                "reference_hours": F.sum("earlier").over(feature_window),
                "recent_hours": F.sum("recent").over(feature_window),
            }
        )
        .filter((col("reference_hours") > 0) & (col("recent_hours") > 0))
        .groupBy("zone_id", "feature", "reference_hours", "recent_hours")
        .agg(
            (
                F.sum(compute_psi_term(col("earlier"), col("recent"))) + empty_bins_psi
            ).alias("psi")
        )
        .withColumn("retrain", col("psi") >= threshold)
    )
