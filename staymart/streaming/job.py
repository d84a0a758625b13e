"""Base class and file sources shared by all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from staymart.schema import TRAIN

DEFAULT_BATCH_BYTES = 8 * 2**30
# By default, Spark silently skips files more than a week older than the newest one, which is common in backfills.
_MAX_FILE_AGE = "36500d"


def create_landing_reader(
    spark: SparkSession, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataStreamReader:
    """Create a reader that processes any backlog in size-limited micro-batches, which also bounds input per task."""
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )


def log_stream(
    spark: SparkSession,
    landing: str,
    declared: StructType = TRAIN,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream log rows from the Parquet files arriving in `landing`."""
    return create_landing_reader(spark, batch_bytes).schema(declared).parquet(landing)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder so it can resume after a restart.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Writes are labeled with that
    ID and skipped if already committed, which gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output table as of the last completed micro-batch."""

    @abstractmethod
    def _take_batch(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch under `label`, unless it is already committed."""

    def start(self, source: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with a trigger such as `processingTime="1 minute"`."""
        writer = source.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._take_batch(batch_df, str(batch_id))
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self, source: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(source, availableNow=True).awaitTermination()
