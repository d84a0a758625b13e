"""Dashboard tables computed directly from a raw data directory."""

from pyspark.sql import DataFrame, SparkSession

from staymart.core.dimensions import HOTEL_MARKET
from staymart.core.events import DATE_ROLES, eligible_events, union_logs_with_core_names
from staymart.core.queries import dim_date
from staymart.core.shortcut import build_imputed_events
from staymart.dashboards import charts, conversion, overview, retention
from staymart.marts import daily
from staymart.marts.catalog import MARTS
from staymart.marts.queries import (
    mart_booking_frequency_exact,
    mart_retention_cohort,
    mart_travel_calendar_daily,
)
from staymart.operators.aggregates import summarize
from staymart.sessions.rule import session_totals
from staymart.sources.raw import RawTables
from staymart.sources.scratch import materialize
from staymart.sources.warehouse import Warehouse


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return eligible_events(RawTables(spark, data_dir).train)


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a single row of headline KPIs for the full period and write it as JSON."""
    columns = ("event_ts", "event_date", "is_mobile", "quality_issue_count")
    events = materialize(build_imputed_events(RawTables(spark, data_dir), *columns))
    kpis = overview.compute_headline_metrics(events, session_totals(events))
    return Warehouse.scratch(spark).report("kpi_snapshot", "json").replace(kpis)


def dash_product_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly overview of user activity, bookings, conversion, mobile shares and sessions."""
    events = _load_events(spark, data_dir)
    return overview.compute_monthly_product_metrics(events, session_totals(events))


def dash_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily conversion, travel and data quality time series in long format."""
    columns = (
        *daily.QUALITY_COLUMNS,
        *(f"{date_role}_key" for date_role in DATE_ROLES),
        "lead_days",
        "stay_nights",
    )
    events = materialize(build_imputed_events(RawTables(spark, data_dir), *columns))
    return overview.unpivot_daily_metrics(
        summarize(events, ["date_key"], "bookings", "booking_row_rate"),
        daily.travel_calendar_daily(events, dim_date(spark, data_dir)),
        daily.data_quality_daily(events),
    )


def dash_travel_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average daily check-ins by month, and bookings versus check-ins by weekday."""
    return overview.compute_travel_seasonality(
        mart_travel_calendar_daily(spark, data_dir)
    )


def yearly_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year changes in mix and conversion by channel, device and package."""
    return overview.compute_mix_drift(_load_events(spark, data_dir))


def dash_channel_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and conversion by channel, device, channel/device and month/device."""
    return conversion.aggregate_by_channel_and_device(_load_events(spark, data_dir))


def dash_trip_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion by lead time, stay length, party segment and package."""
    return conversion.aggregate_by_trip_segment(_load_events(spark, data_dir))


def dash_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 destinations by bookings and the top 20 by conversion rate."""
    return conversion.rank_destinations(_load_events(spark, data_dir))


def dash_market_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and weighted conversion for each hotel market."""
    raw = RawTables(spark, data_dir)
    return conversion.rank_markets(
        eligible_events(raw.train),
        HOTEL_MARKET.build(union_logs_with_core_names(raw.train, raw.test)),
    )


def dash_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall repeat-booking retention curve, weighted by cohort size."""
    return retention.compute_retention_curve(mart_retention_cohort(spark, data_dir))


def dash_cohort_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new bookers per month and their repeat-booking rates after one, three and six months."""
    return retention.compute_cohort_milestones(mart_retention_cohort(spark, data_dir))


def dash_booking_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat-booking funnel: users by booking count (up to 20) and the share who book again."""
    return retention.compute_repeat_booking_funnel(
        mart_booking_frequency_exact(spark, data_dir)
    )


def dash_overview_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data points for the overview charts from their source marts."""
    columns = ("year_month", "channel", "is_mobile", "lead_days", "stay_nights")
    dimension_names = ["dim_platform", "dim_hotel_market"]
    events = materialize(
        build_imputed_events(
            RawTables(spark, data_dir), *columns, dimensions=dimension_names
        )
    )
    return charts.build_overview_points(
        {name: MARTS[name].build(events) for name in charts.get_required_marts()}
    )
