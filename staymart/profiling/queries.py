"""Queries that profile the train log in a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from staymart.models.vectors import build_feature_vectors
from staymart.profiling import behaviour, quality
from staymart.sources.raw import RawTables


def eda_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, weighted events, clicks, bookings, exact duplicates and bookers without a click."""
    return quality.volume_summary(RawTables(spark, data_dir).train)


def eda_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality and range of every raw column."""
    return quality.column_profile(RawTables(spark, data_dir).train)


def eda_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, inconsistent and out-of-range dates, and report the range of each date column."""
    return quality.date_quality(RawTables(spark, data_dir).train)


def eda_value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of events per row (`cnt`), check-in year and check-out year."""
    return quality.value_distributions(RawTables(spark, data_dir).train)


def eda_destination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure destination feature coverage of the log by IDs, events and bookings."""
    raw = RawTables(spark, data_dir)
    return quality.destination_coverage(raw.train, raw.destinations)


def eda_destination_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destinations with duplicate latent feature vectors."""
    return quality.find_duplicate_vectors(
        build_feature_vectors(RawTables(spark, data_dir).destinations)
    )


def rerun_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare control totals before and after late-arriving events; a difference indicates an incomplete load."""
    raw = RawTables(spark, data_dir)
    return quality.compare_runs(raw.train, raw.deliveries)


def eda_cnt_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare events per row (`cnt`) for clicks and bookings."""
    return behaviour.multiplicity_by_outcome(RawTables(spark, data_dir).train)


def eda_cnt_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile `cnt` and its heavy tail by channel, device, package and month."""
    return behaviour.multiplicity_by_segment(RawTables(spark, data_dir).train)


def eda_monthly_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly event concentration across destinations, markets, clusters and channels."""
    return behaviour.monthly_concentration(RawTables(spark, data_dir).train)


def eda_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event concentration in the top destinations, markets, clusters and channels."""
    return behaviour.concentration(RawTables(spark, data_dir).train)


def eda_segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking rates for product segments that meet the minimum row count."""
    return behaviour.segment_rates(RawTables(spark, data_dir).train)


def eda_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly seasonality in activity, weighted booking rate, users and bookers."""
    return behaviour.monthly_activity(RawTables(spark, data_dir).train)


def eda_lead_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of lead time and stay length."""
    return behaviour.lead_and_stay_quantiles(RawTables(spark, data_dir).train)


def eda_lead_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted booking rate by fine-grained lead time bucket."""
    return behaviour.booking_rate_by_lead_bucket(RawTables(spark, data_dir).train)


def eda_user_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often users return, book and revisit destinations."""
    return behaviour.user_frequency(RawTables(spark, data_dir).train)


def eda_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 destinations by events, with booking rate and distinct user and cluster counts."""
    return behaviour.top_destinations(RawTables(spark, data_dir).train)
