"""CSV extracts for manually mapping the log's codes to names."""

from pyspark.sql import DataFrame

from staymart.profiling.quality import column_profile
from staymart.runtime import map_concurrently
from staymart.sources.warehouse import Warehouse

# Codes not yet mapped to names: site, user and hotel locations, and the channel.
LOCATION_COLUMNS = (
    "posa_continent",
    "user_location_country",
    "user_location_region",
    "user_location_city",
    "channel",
    "hotel_continent",
    "hotel_country",
    "hotel_market",
)


def export_location_codes(log: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Export row-level codes, their distinct combinations and a column profile; return the extracts as read back."""
    codes = log.select(*LOCATION_COLUMNS)
    extracts = {
        "location_codes": codes,
        "location_code_combinations": codes.distinct(),
        "location_code_profile": column_profile(codes),
    }
    return map_concurrently(
        warehouse.spark,
        extracts,
        lambda name: warehouse.report(name, "csv").replace(extracts[name]),
    )
