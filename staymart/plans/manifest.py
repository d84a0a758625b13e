"""Run manifests that record a job's outputs and validation results."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.runtime import map_concurrently
from staymart.sources.warehouse import REPORTS, Warehouse


def utc_now() -> str:
    return datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S.%f")


def compute_sections(spark: SparkSession, **sections: DataFrame) -> dict[str, pa.Table]:
    """Collect manifest sections concurrently as Arrow tables. Can run while the job is still writing other tables."""
    return map_concurrently(spark, sections, lambda name: sections[name].toArrow())


@dataclass(frozen=True)
class Manifest:
    """A single-row JSON table. Each section is a small report with one row per table or check, never per event."""

    table: DataFrame

    @classmethod
    def write(
        cls,
        warehouse: Warehouse,
        job: str,
        **entries: DataFrame | pa.Table | str | int | bool,
    ) -> "Manifest":
        """Write the scalar values and sections in `entries`. Sections may be precomputed with `compute_sections`.

        The manifest is registered as the view `reports_<job>_manifest`.
        """
        spark, entries = warehouse.spark, {"job": job, **entries}
        entries |= compute_sections(
            spark,
            **{
                name: entry
                for name, entry in entries.items()
                if isinstance(entry, DataFrame)
            },
        )
        sections = {
            name: pa.array([entry.to_pylist()], pa.list_(pa.struct(entry.schema)))
            for name, entry in entries.items()
            if isinstance(entry, pa.Table)
        }
        manifest_df = spark.createDataFrame(pa.table(sections)).select(
            F.lit(utc_now()).alias("finished_at"),
            *(
                (F.sort_array(name) if name in sections else F.lit(entry)).alias(name)
                for name, entry in entries.items()
            ),
        )
        warehouse.report(f"{job}_manifest", "json").replace(manifest_df)
        return cls(warehouse.register(REPORTS, f"{job}_manifest", "json"))

    @classmethod
    def read(cls, warehouse: Warehouse, job: str) -> "Manifest":
        """Read the manifest of the job's last completed run."""
        return cls(warehouse.report(f"{job}_manifest", "json").read())

    def section(self, name: str) -> DataFrame:
        """Return the named section as a DataFrame."""
        return self.table.select(F.inline(name))

    def summary(self) -> DataFrame:
        """Return the first section, which is the job's main report."""
        return self.section(
            next(
                name for name, entry in self.content.items() if isinstance(entry, list)
            )
        )

    @cached_property
    def content(self) -> dict[str, Any]:
        return self.table.first().asDict(recursive=True)

    @property
    def failures(self) -> list[str]:
        """One message per failed check, i.e. each row in any section where `passed` is false."""
        return [
            f"{name}: {', '.join(f'{key}={value}' for key, value in row.items() if value)}"
            for name, section in self.content.items()
            if isinstance(section, list)
            for row in section
            if row.get("passed") is False
        ]

    @property
    def passed(self) -> bool:
        return not self.failures
