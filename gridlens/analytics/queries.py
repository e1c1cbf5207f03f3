"""Entry points that build each report from a landing folder. Tables are written to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.analytics import balance, demand, municipalities, scores, series, sites
from gridlens.ingest.curated import Curated
from gridlens.ingest.load import HOURLY_LOAD
from gridlens.ingest.normalize import PRODUCTION
from gridlens.periods import DASHBOARD_RANGE
from gridlens.session import run_concurrently
from gridlens.sinks.warehouse import Warehouse


def energy_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Write the load and production tables, publish the energy balance view and return its rows."""
    warehouse = Warehouse.scratch(spark)
    curated = Curated.at(spark, folder)
    run_concurrently(
        spark,
        [
            lambda: warehouse.replace(HOURLY_LOAD, curated.hourly_load()),
            lambda: warehouse.replace(
                PRODUCTION, curated.production().drop("received_at")
            ),
        ],
    )
    balance.publish_balance_view(warehouse)
    return warehouse.read(balance.ENERGY_BALANCE)


def hourly_buy_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the buy score per hour of day, with its means, correlation, buy flag and bands."""
    return scores.build_buy_score_table(_read_hourly_profile(spark, folder))


def hourly_profile_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily curve of the buy score and the correlation between load and production."""
    return scores.build_profile_curve(_read_hourly_profile(spark, folder))


def weekend_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekends with weekdays by hour of day."""
    return scores.compare_weekend_to_weekday(_hours(spark, folder))


def buy_rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the hour-of-day buy flag, deriving each flag from prior days only."""
    return scores.backtest_buy_rule(_hours(spark, folder))


def net_demand_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hours in the green, yellow and red bands per zone and month."""
    return demand.count_monthly_band_hours(_hours(spark, folder))


def best_buy_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's ten days with the lowest mean net demand."""
    return demand.find_lowest_demand_days(_hours(spark, folder))


def best_buy_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's 24 hours with the lowest net demand."""
    return demand.find_lowest_demand_hours(_hours(spark, folder))


def best_buy_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three-hour window with the lowest mean net demand per zone and day."""
    return demand.find_lowest_demand_windows(_hours(spark, folder))


def green_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return streaks of consecutive hours in the green band."""
    return demand.green_spells(_hours(spark, folder))


def rolling_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hour's trailing 24-hour and 7-day renewable coverage."""
    production_row_count = (
        Curated.at(spark, folder).landing.read("production_raw").count()
    )
    return demand.rolling_coverage(
        _hours(spark, folder), expected_hours=production_row_count
    )


def renewable_share_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return energy and coverage by zone and month, with subtotals and a grand total."""
    return demand.compute_energy_rollup(_hours(spark, folder))


def series_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly load for the dashboard time range."""
    return series.load(Curated.at(spark, folder).hourly_load(), DASHBOARD_RANGE)


def series_production(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four production sources for the dashboard time range."""
    return series.production(Curated.at(spark, folder).production(), DASHBOARD_RANGE)


def series_radiation(spark: SparkSession, folder: str) -> DataFrame:
    """Return global, direct and diffuse radiation for the dashboard time range."""
    return series.radiation(Curated.at(spark, folder).radiation(), DASHBOARD_RANGE)


def series_wind(spark: SparkSession, folder: str) -> DataFrame:
    """Return wind speed from each source for the dashboard time range."""
    return series.wind(Curated.at(spark, folder).wind(), DASHBOARD_RANGE)


def series_production_vs_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return total production versus load for the dashboard time range."""
    curated = Curated.at(spark, folder)
    return series.production_against_load(
        curated.hourly_load(), curated.production(), DASHBOARD_RANGE
    )


def series_net_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return net demand and its band for the dashboard time range."""
    curated = Curated.at(spark, folder)
    return series.net_demand(
        curated.hourly_load(), curated.production(), DASHBOARD_RANGE
    )


def series_load_downsampled(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample raw load to four points per six-hour bucket, preserving peaks in long-range charts."""
    return series.downsample_load(Curated.at(spark, folder).readings())


def regional_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily municipal output with reported regional production."""
    curated = Curated.at(spark, folder)
    return municipalities.reconcile(curated.municipal(), curated.production())


def municipal_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five municipalities by solar and by wind energy per zone and month."""
    return municipalities.rank_top_producers(Curated.at(spark, folder).municipal())


def municipal_capacity_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each municipality's monthly output relative to the capacity installed at the time."""
    return municipalities.compute_capacity_factors(
        Curated.at(spark, folder).municipal()
    )


def capacity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the validity periods of each municipality's installed capacity."""
    warehouse = Warehouse.scratch(spark)
    periods = municipalities.build_capacity_periods(
        Curated.at(spark, folder).municipal()
    )
    warehouse.replace(municipalities.CAPACITY_HISTORY, periods)
    return warehouse.read(municipalities.CAPACITY_HISTORY)


def apartment_tariff_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily energy and peak power per apartment and tariff."""
    return sites.compute_tariff_energy(Curated.at(spark, folder).apartment_meters())


def district_component_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's shared consumption by component, comparing 2022 with 2021."""
    return sites.compute_component_shares(Curated.at(spark, folder).district_meters())


def site_peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's daily peak demand, broken down into district and apartment demand."""
    curated = Curated.at(spark, folder)
    return sites.compute_daily_peaks(
        curated.district_meters(), curated.apartment_meters()
    )


def _read_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    curated = Curated.at(spark, folder)
    return balance.aggregate_hourly_totals(curated.readings(), curated.production())


def _hours(spark: SparkSession, folder: str) -> DataFrame:
    return balance.compute_hourly_balance(_read_hourly_totals(spark, folder))


def _read_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    curated = Curated.at(spark, folder)
    return scores.build_hour_of_day_profile(curated.readings(), curated.production())
