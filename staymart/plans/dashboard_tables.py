"""Build the small serving tables that back the dashboard charts."""

from pyspark.sql import DataFrame

from staymart.dashboards import charts, conversion, overview, retention
from staymart.marts.catalog import MARTS
from staymart.operators.frames import union_with_label
from staymart.plans.manifest import Manifest
from staymart.plans.mart_layer import EVENT_TABLES, read_core_events
from staymart.sources.warehouse import CORE, MART, SERVING, Warehouse


def build_dashboard_tables(warehouse: Warehouse) -> Manifest:
    """Write the chart tables from the stored core layer and marts, and export the KPI snapshot as JSON."""
    warehouse = warehouse.on_build_of(core=[*EVENT_TABLES, "fct_session"], marts=MARTS)
    serving_tables = warehouse.write_all(SERVING, _build_chart_tables(warehouse))
    warehouse.report("kpi_snapshot", "json").replace(serving_tables["kpi_snapshot"])
    row_counts = {
        name: df.selectExpr("count(*) AS row_count")
        for name, df in serving_tables.items()
    }
    return Manifest.write(
        warehouse,
        "build_dashboard_tables",
        tables=union_with_label(row_counts, "table_name"),
    )


def _build_chart_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    events = read_core_events(warehouse)
    sessions = warehouse.read(CORE, "fct_session")
    marts = {name: warehouse.read(MART, name) for name in MARTS}
    product = marts["mart_product_daily"]
    data_quality = marts["mart_data_quality_daily"]
    travel_calendar = marts["mart_travel_calendar_daily"]
    cohorts = marts["mart_retention_cohort"]
    return {
        "kpi_snapshot": overview.compute_headline_metrics(events, sessions),
        "dash_product_monthly": overview.compute_monthly_product_metrics(
            events, sessions
        ),
        "dash_daily_series": overview.unpivot_daily_metrics(
            product, travel_calendar, data_quality
        ),
        "dash_travel_seasonality": overview.compute_travel_seasonality(travel_calendar),
        "yearly_mix_drift": overview.compute_mix_drift(events),
        "dash_channel_device": conversion.aggregate_by_channel_and_device(events),
        "dash_trip_conversion": conversion.aggregate_by_trip_segment(events),
        "dash_top_destinations": conversion.rank_destinations(events),
        "dash_market_conversion": conversion.rank_markets(
            events, warehouse.read(CORE, "dim_hotel_market")
        ),
        "dash_retention_curve": retention.compute_retention_curve(cohorts),
        "dash_cohort_milestones": retention.compute_cohort_milestones(cohorts),
        "dash_booking_ladder": retention.compute_repeat_booking_funnel(
            marts["mart_booking_frequency_exact"]
        ),
        "dash_overview_charts": charts.build_overview_points(marts),
    }
