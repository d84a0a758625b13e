"""Job that publishes registered marts to the serving layer used by dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from staymart.marts.catalog import MARTS
from staymart.operators.frames import literal_table
from staymart.plans.manifest import Manifest
from staymart.runtime import map_concurrently
from staymart.sources.warehouse import MART, SERVING, Warehouse
from staymart.validation.registry import parse_metric_definitions

METRIC_DEFINITIONS = "metric_definitions"


def serving_type(data_type: DataType) -> str:
    """Map a Spark data type to a SQL type supported by all dashboard tools."""
    match data_type:
        case IntegralType():
            return "bigint"
        case FloatType() | DoubleType():
            return "double"
        case BooleanType() | DateType() | TimestampType() | TimestampNTZType():
            return data_type.simpleString()
    return "string"


def publish(
    warehouse: Warehouse, registry: DataFrame, dry_run: bool = False
) -> Manifest:
    """Overwrite the serving table and metric definitions of every registered mart.

    A registered name that is not in the catalog or has not been written is rejected and fails the job. This
    allowlist keeps arbitrary registry text out of paths. A dry run only writes the report. Marts from a
    stale core build fail the job before anything is written.
    """
    known_names = (
        registry.select("mart_name").filter(F.col("mart_name").isin(*MARTS)).distinct()
    )
    registered = [row.mart_name for row in known_names.collect()]
    accepted = sorted(set(registered) - set(warehouse.missing(MART, registered)))
    warehouse = warehouse.on_build_of(marts=accepted)

    def publish_mart(name: str) -> tuple:
        source = warehouse.table(MART, name)
        mart = source.read()
        cast_df = mart.selectExpr(
            *(
                f"CAST(`{f.name}` AS {serving_type(f.dataType)}) AS `{f.name}`"
                for f in mart.schema
            )
        )
        serving_df = cast_df if dry_run else warehouse.write(SERVING, name, cast_df)
        return (
            name,
            "planned" if dry_run else "published",
            serving_df.count(),
            len(serving_df.columns),
            source.size_bytes(),
        )

    load_results = literal_table(
        warehouse.spark,
        map_concurrently(warehouse.spark, accepted, publish_mart).values(),
        "mart_name string, status string, row_count bigint, column_count bigint, size_bytes bigint",
    )
    definitions = parse_metric_definitions(
        registry.filter(F.col("mart_name").isin(accepted))
    )
    if not dry_run:
        definitions = _upsert_definitions(warehouse, definitions, accepted)
    metric_counts = definitions.groupBy("mart_name").agg(
        F.count("*").alias("metric_count")
    )
    load_results = load_results.join(metric_counts, "mart_name", "left").fillna(
        0, ["metric_count"]
    )
    report = registry.join(load_results, "mart_name", "left").selectExpr(
        "mart_name",
        "coalesce(status, 'refused') AS status",
        "row_count",
        "column_count",
        "metric_count",
        "size_bytes",
        "status IS NOT NULL AS passed",
    )
    return Manifest.write(
        warehouse, "publish_dry_run" if dry_run else "publish_marts", tables=report
    )


def _upsert_definitions(
    warehouse: Warehouse, definitions: DataFrame, mart_names: list[str]
) -> DataFrame:
    """Replace the metric definitions for `mart_names`, preserving those of other marts."""
    target = warehouse.table(SERVING, METRIC_DEFINITIONS)
    if target.exists():
        definitions = definitions.unionByName(
            target.read().filter(~F.col("mart_name").isin(mart_names))
        )
    return warehouse.write(SERVING, METRIC_DEFINITIONS, definitions)
