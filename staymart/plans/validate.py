"""Job that validates a folder of marts."""

from pyspark.sql import DataFrame, SparkSession

from staymart.marts.catalog import MARTS
from staymart.plans.manifest import Manifest
from staymart.sources.tables import find_table
from staymart.sources.warehouse import MART, Warehouse
from staymart.validation.marts import check_marts
from staymart.validation.reconcile import reconcile
from staymart.validation.registry import check_registry


def find_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the marts found in `folder`, each stored as a table, `<name>.parquet` or `<name>.csv`."""
    marts = {name: find_table(spark, folder, name) for name in MARTS}
    return {name: mart for name, mart in marts.items() if mart is not None}


def validate_folder(
    warehouse: Warehouse, registry: DataFrame, folder: str | None = None
) -> Manifest:
    """Validate and reconcile the marts, check the registry, and return a manifest listing all failures.

    Reads the warehouse's marts unless `folder` points to another location, such as an export. Warehouse
    marts must all come from the current core build.
    """
    if not folder:
        warehouse.on_build_of(
            marts=[name for name in warehouse.names(MART) if name in MARTS]
        )
    folder = folder or warehouse.path(MART)
    marts = find_marts(warehouse.spark, folder)
    return Manifest.write(
        warehouse,
        "validate_marts",
        folder=folder,
        tables=check_marts(warehouse.spark, marts),
        reconciliation=reconcile(warehouse.spark, marts),
        registry=check_registry(registry, marts).selectExpr(
            "*", "status = 'ok' AS passed"
        ),
    )
