"""Versioned tables with atomic writes.

Each write goes to a new version folder that becomes visible only once its commit marker exists. Readers
never see partial writes, a failed job leaves the table unchanged, and no file is ever overwritten.
Concurrent writers to the same table are not supported.
"""

import json
import logging
import re
import time
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staymart.errors import MissingInputError
from staymart.operators.frames import join_null_safe, union_all
from staymart.sources.files import Location, ManagedFolder

logger = logging.getLogger(__name__)

# Preserve whitespace in strings. With a null marker that never occurs in the data, the reader parses an empty field
# as null and a quoted empty field as an empty string.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
LOSSLESS_CSV_READ_OPTIONS = LOSSLESS_CSV_OPTIONS | {"nullValue": "\0"}
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": LOSSLESS_CSV_OPTIONS | {"lineSep": "\n"},
    "json": {"ignoreNullFields": "false"},
}
_READ_OPTIONS = {
    "csv": LOSSLESS_CSV_READ_OPTIONS | {"lineSep": "\n", "multiLine": True}
}
_FULL, _CHANGE, _FOLD = "full", "change", "fold"
_MARKER, _SCHEMA = "_COMMITTED", "_schema.json"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9.-]*")


@dataclass(frozen=True)
class Version:
    """A committed write: a full snapshot, an incremental change, or a compaction of some partitions."""

    number: int
    kind: str
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Version":
        number, kind, label, _attempt = path.rpartition("/v")[2].split("_")
        return cls(int(number), kind, label, path)


class _PartitionVersion(NamedTuple):
    """The folder for one partition of a version, or for the whole version if the table is unpartitioned."""

    version: Version
    partition: int | None
    path: str


class Table:
    """A versioned table that supports full overwrites and appends.

    A write may carry a label, such as a batch ID, so that a restarted job can skip committed writes.
    `partition_by` names a non-null integer column; each version has one folder per value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.file_format = file_format
        self.partition_by = partition_by
        self._own_folders: dict[Version, ManagedFolder] = {}

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        markers = self.location.glob(f"v*/{_MARKER}")
        return [Version.at(marker.removesuffix(f"/{_MARKER}")) for marker in markers]

    def current_versions(self) -> list[Version]:
        """Return the versions that make up the current table: the latest full snapshot and all later versions."""
        versions = self.versions()
        if not versions:
            raise MissingInputError("table was never written", [self.location.path])
        snapshot_number = max(
            (version.number for version in versions if version.kind == _FULL), default=0
        )
        return [version for version in versions if version.number >= snapshot_number]

    def exists(self) -> bool:
        return bool(self.versions())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(version.label == label for version in self.versions())

    def size_bytes(self) -> int:
        return sum(
            Location(self.spark, version.path).size_bytes()
            for version in self.current_versions()
        )

    def partitions(self) -> set[int]:
        return {part.partition for part in self._pieces(self.current_versions())}

    def unused_folders(self) -> list[str]:
        """List the folders of superseded versions and of failed or in-progress writes."""
        current_paths = (
            {version.path for version in self.current_versions()}
            if self.exists()
            else set()
        )
        return [
            folder
            for folder in self.location.glob("v[0-9]*_*")
            if folder not in current_paths
        ]

    def discard_own_leftovers(self) -> None:
        """Delete this instance's writes that predate the last two full snapshots.

        Those two snapshots are retained because running queries may still be reading them.
        """
        snapshots = [
            version.number for version in self.versions() if version.kind == _FULL
        ]
        for version in [
            version
            for version in self._own_folders
            if version.number < min(snapshots[-2:], default=0)
        ]:
            self._own_folders.pop(version).discard()

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to `partitions`. Files in pruned partitions are not listed."""
        return self.read_versions(self.current_versions(), partitions)

    def read_versions(
        self, versions: Sequence[Version], partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the rows written by the given versions in a single scan."""
        return self._scan(self._pieces(versions, partitions), versions[-1])

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        audit: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written rows.

        `audit` receives the written rows before the commit and can reject them by raising an exception.
        """
        return self._commit(df, _FULL, label, audit)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append `df` to the table and return the written rows."""
        return self._commit(df, _CHANGE, label)

    def _next_number(self) -> int:
        return 1 + max((version.number for version in self.versions()), default=0)

    def _pieces(
        self, versions: Sequence[Version], partitions: Collection[int] | None = None
    ) -> list[_PartitionVersion]:
        if not self.partition_by:
            return [
                _PartitionVersion(version, None, version.path) for version in versions
            ]
        parts = (
            _PartitionVersion(version, int(path.rpartition("=")[2]), path)
            for version in versions
            for path in Location(self.spark, version.path).glob(
                f"{self.partition_by}=*"
            )
        )
        return [
            part for part in parts if partitions is None or part.partition in partitions
        ]

    def _scan(
        self, parts: Sequence[_PartitionVersion], schema_version: Version
    ) -> DataFrame:
        """Read `parts` using the schema stored with `schema_version`."""
        schema = StructType.fromJson(
            json.loads(
                Location(self.spark, f"{schema_version.path}/{_SCHEMA}").read_text()
            )
        )
        file_schema = StructType()
        for field in schema:
            file_schema.add(
                f"_{field.name}" if field.name == self.partition_by else field.name,
                field.dataType,
            )
        reader = self.spark.read.options(**_READ_OPTIONS.get(self.file_format, {}))
        return reader.load(
            [part.path for part in parts], self.file_format, file_schema
        ).toDF(*schema.names)

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        label: str = "",
        audit: Callable[[DataFrame], None] | None = None,
        covered: Collection[int] = (),
    ) -> DataFrame:
        """Write and commit a new version. Partitions in `covered` get a folder even if they are empty."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label holds only letters, digits, dots and hyphens: {label!r}"
            )
        start_time = time.monotonic()
        folder = ManagedFolder(
            self.spark, f"{self.location}/v{self._next_number():09d}_{kind}_{label}_"
        )
        self._own_folders[Version.at(folder.path)] = folder
        output_df, partition_col = df, None
        if self.partition_by:
            # Rebalancing avoids small files and splits large partitions across tasks. The data files keep a copy
            # of the partition column so that folders from different versions can be read together.
            partition_col = self.partition_by
            output_df = df.hint("rebalance", partition_col).withColumn(
                f"_{partition_col}", F.col(partition_col)
            )
        output_df.write.save(
            folder.path,
            self.file_format,
            partitionBy=partition_col,
            **_WRITE_OPTIONS[self.file_format],
        )
        for partition in covered:
            (folder / f"{self.partition_by}={partition}").make_folder()
        (folder / _SCHEMA).write_text(df.schema.json())
        written_df = self.read_versions([Version.at(folder.path)])
        if audit:
            audit(written_df)
        (folder / _MARKER).write_text("")
        logger.info("committed %s in %.1f s", folder, time.monotonic() - start_time)
        return written_df


class KeyedTable(Table):
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes only the changed rows, which are merged with the base data at read time. After
    `max_changes` upserts, a partition is compacted without reading or rewriting the other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: str | None = None,
        max_changes: int = 16,
    ):
        super().__init__(spark, path, partition_by=partition_by)
        self.key = [*key, partition_by] if partition_by else list(key)
        self.max_changes = max_changes

    def upsert(
        self, df: DataFrame, label: str = "", removed: DataFrame | None = None
    ) -> None:
        """Atomically upsert `df` and delete the keys in `removed` that are not in `df`.

        The key includes the partition column.
        """
        if not self.exists():
            self.replace(df, label)
            return
        changes_df = df.withColumn("_removed", F.lit(False))
        if removed is not None:
            changes_df = union_all(
                [changes_df, removed.select(*self.key, F.lit(True).alias("_removed"))]
            )
        self.append(
            changes_df.withColumn("_version", F.lit(self._next_number())), label
        )
        change_counts = Counter(
            part.partition
            for part in self._live_pieces()
            if part.version.kind == _CHANGE
        )
        partitions_to_compact = [
            partition
            for partition, count in change_counts.items()
            if count >= self.max_changes
        ]
        if partitions_to_compact and self.partition_by:
            self._commit(
                self.read(partitions_to_compact), _FOLD, covered=partitions_to_compact
            )
        elif partitions_to_compact:
            self.replace(self.read())

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        parts = self._live_pieces(partitions)
        base_df = self._scan(
            [part for part in parts if part.version.kind != _CHANGE],
            self.current_versions()[0],
        )
        change_parts = [part for part in parts if part.version.kind == _CHANGE]
        if not change_parts:
            return base_df
        changes_df = self._scan(change_parts, change_parts[-1].version)
        newest_first = Window.partitionBy(*self.key).orderBy(
            F.desc("_version"), "_removed"
        )
        latest_df = changes_df.withColumn(
            "_age", F.row_number().over(newest_first)
        ).filter("_age = 1 AND NOT _removed")
        unchanged_df = join_null_safe(
            base_df, changes_df.select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.unionByName(latest_df.select(*base_df.columns))

    def _live_pieces(
        self, partitions: Collection[int] | None = None
    ) -> list[_PartitionVersion]:
        """Return the current partition versions that have not been superseded by a compaction."""
        parts = self._pieces(self.current_versions(), partitions)
        last_compaction = {
            part.partition: part.version.number
            for part in parts
            if part.version.kind == _FOLD
        }
        return [
            part
            for part in parts
            if part.version.number >= last_compaction.get(part.partition, 0)
        ]


def find_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame | None:
    """Read `name` from `folder`, trying `<name>.parquet`, a versioned table, then `<name>.csv`; else return None."""
    path = f"{folder}/{name}"
    reader = spark.read.schema(schema) if schema else spark.read
    if Location(spark, f"{path}.parquet").exists():
        return reader.parquet(f"{path}.parquet")
    if Table(spark, path).exists():
        return Table(spark, path).read()
    if Location(spark, f"{path}.csv").exists():
        return reader.options(**LOSSLESS_CSV_READ_OPTIONS).csv(
            f"{path}.csv", inferSchema=True, mode="FAILFAST"
        )
    return None
