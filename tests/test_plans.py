"""Test query plan properties that affect scalability: pruning, pushdown, shuffles and join strategies."""

from __future__ import annotations

import contextlib
import io
import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, rand, timestamp_seconds, when

from gridlens.analytics import balance, series
from gridlens.cli import discover_reports
from gridlens.ingest.curated import Curated
from gridlens.ingest.load import resample_hourly
from gridlens.ingest.municipal import repartition_daily_files, join_register
from gridlens.ingest.register import build_join_lookup
from gridlens.periods import DASHBOARD_RANGE
from gridlens.session import CHECKPOINT_SETTING, shared_folder
from gridlens.sinks.tiles import Tile, TiledTable
from gridlens.sources.landing import Landing
from tests.builders import at, make_df


def explain_plan(df, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    apply_settings(dict(original_settings))


def test_load_query_prunes_columns_pushes_down_filters_and_parses_once(
    spark, sample_folder
):
    plan = explain_plan(
        series.select_zone_series(
            series.load(
                Curated.at(spark, sample_folder).hourly_load(), DASHBOARD_RANGE
            ),
            1,
        )
    )
    assert "ReadSchema: struct<zone_id:bigint,datetime:string,totalload:double>" in plan
    assert "LessThan(totalload,Infinity)" in plan and "EqualTo(zone_id,1)" in plan
    assert plan.count("RLIKE") == 1


def test_time_range_is_pushed_down_to_table_scan(spark, warehouse):
    warehouse.replace(
        "hourly_load", make_df(spark, "zone_id bigint, ts timestamp, load_mw double")
    )
    plan = explain_plan(series.load(warehouse.read("hourly_load"), DASHBOARD_RANGE))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThanOrEqual\(ts", plan
    )


def test_both_time_bounds_are_pushed_down_to_load_and_production_scans(
    spark, warehouse
):
    source_ddl = ", ".join(
        f"{source}_{kind}_mw double"
        for source in ("grid", "regional")
        for kind in ("solar", "wind")
    )
    warehouse.replace(
        "hourly_load", make_df(spark, "zone_id bigint, ts timestamp, load_mw double")
    )
    warehouse.replace(
        "production", make_df(spark, f"zone_id bigint, ts timestamp, {source_ddl}")
    )
    for query in (series.net_demand, series.production_against_load):
        plan = explain_plan(
            query(
                warehouse.read("hourly_load"),
                warehouse.read("production"),
                DASHBOARD_RANGE,
            )
        )
        assert (
            len(
                re.findall(
                    r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThan\w*\(ts", plan
                )
            )
            == 2
        )


def test_reading_selected_tiles_prunes_partitions(spark, warehouse):
    table = TiledTable(warehouse, "events")
    table.rewrite(
        make_df(
            spark,
            "zone_id bigint, ts timestamp",
            (1, at("2026-03-01")),
            (1, at("2026-03-02")),
        ),
        [],
    )
    assert re.search(
        r"PartitionFilters: .*20514/0", explain_plan(table.read([Tile(20514, 0)]))
    )


def test_municipal_and_meter_files_are_shuffled_once(spark, sample_folder):
    curated = Curated.at(spark, sample_folder)
    for df in (
        repartition_daily_files(curated.landing.read("municipal_files")),
        curated.apartment_meters(),
    ):
        assert explain_plan(df, "simple").count("Exchange") == 1


def test_hourly_totals_use_one_shuffle_and_no_join(spark, sample_folder):
    curated = Curated.at(spark, sample_folder)
    plan = explain_plan(
        balance.aggregate_hourly_totals(curated.readings(), curated.production()),
        "simple",
    )
    assert plan.count("Exchange") == 1 and "partial_sum" in plan and "Join" not in plan


def test_refetches_are_deduplicated_map_side_and_cells_are_exploded_after_shuffle(
    spark, sample_folder
):
    plan = explain_plan(Curated.at(spark, sample_folder).municipal(), "simple")
    assert re.search(
        r"BroadcastHashJoin.*Generate.*Exchange hashpartitioning[^\n]*\n[^\n]*Partial",
        plan,
        re.DOTALL,
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(1_000_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_register_is_broadcast_only_within_size_limit(
    spark, sample_folder, limit, join
):
    lookup_df = build_join_lookup(
        Landing(spark, sample_folder).read("register_files"), limit
    )
    assert join in explain_plan(join_register(spark.range(5).toDF("code"), lookup_df))


def test_energy_balance_uses_skew_join_for_skewed_hour(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_ts = timestamp_seconds(
        when(col("id") % 20 == 0, col("id")).otherwise(0) * 3600
    )
    source_cols = [
        rand(1).alias(f"{source}_{kind}_mw")
        for source in ("grid", "regional")
        for kind in ("solar", "wind")
    ]
    df = spark.range(40_000, numPartitions=8).select(
        (col("id") % 2).alias("zone_id"), skewed_ts.alias("ts"), *source_cols
    )
    balance_df = balance.compute_energy_balance(
        resample_hourly(df.withColumn("load_mw", lit(1.0))), df
    )
    assert balance_df.toArrow().num_rows == 40_000
    assert "skew=true" in explain_plan(balance_df, "simple")


@pytest.mark.parametrize(
    "name",
    [
        "hourly_buy_score",
        "rolling_coverage",
        "stuck_load_runs",
        "municipal_capacity_factor",
        "site_peak_demand",
        "municipal_file_calendar",
        "wind_source_agreement",
        "source_overlap",
        "solar_forecast_backtest",
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, sample_folder, name
):
    plan = explain_plan(discover_reports()[name](spark, sample_folder))
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_shared_folder_requires_checkpoint_setting_on_cluster():
    def make_session_stub(settings: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        shared_folder(make_session_stub({CHECKPOINT_SETTING: "hdfs:///work/"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_session_stub({}))
