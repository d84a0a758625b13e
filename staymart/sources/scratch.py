"""Intermediate tables in the cluster's shared checkpoint directory.

Writing them as Parquet truncates lineage. Unlike a cache, the result survives executor loss,
downstream reads benefit from column pruning, and the optimizer has accurate size statistics for join planning.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staymart.errors import WarehouseError
from staymart.sources.files import ManagedFolder

# Parquet v2 uses delta encoding, which stores increasing ids and timestamps compactly.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise WarehouseError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staymart-"))
    return sc.getCheckpointDir()


class ScratchFolder(ManagedFolder):
    """A temporary directory under the checkpoint root, deleted when its `with` block or the application exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{get_checkpoint_root(spark)}/staymart-")
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def hold(self, rows: DataFrame, compact: bool = False) -> DataFrame:
        """Write `rows` to this directory as Parquet and return a DataFrame that reads them back."""
        path = f"{self}/rows"
        rows.write.options(**(COMPACT_WRITE_OPTIONS if compact else {})).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def discard(self) -> None:
        super().discard()
        self._file_system.cancelDeleteOnExit(self._hadoop_path)


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Eagerly write `rows` to Parquet and read them back. Use `compact` for large tables of ids, timestamps and codes."""
    return ScratchFolder(rows.sparkSession).hold(rows, compact)


@contextmanager
def materialized(rows: DataFrame, compact: bool = False) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the `with` block exits. Use in loops and long-running streams."""
    with ScratchFolder(rows.sparkSession) as folder:
        yield folder.hold(rows, compact)
