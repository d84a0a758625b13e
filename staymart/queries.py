"""All queries, keyed by name. Each takes a SparkSession and a folder of raw tables, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staymart.core import queries as core
from staymart.dashboards import queries as dashboards
from staymart.incremental import queries as incremental
from staymart.ingest import queries as ingest
from staymart.marts import queries as marts
from staymart.models import queries as models
from staymart.plans import queries as plans
from staymart.profiling import queries as profiling
from staymart.sessions import queries as sessions
from staymart.users import queries as users

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        core,
        sessions,
        marts,
        plans,
        dashboards,
        users,
        profiling,
        models,
        incremental,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
