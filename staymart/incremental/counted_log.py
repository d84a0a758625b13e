"""The deduplicated log, where a redelivered row only increments its `copies` count."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.functions.dates import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    parse_event_time,
)
from staymart.operators.frames import join_null_safe, union_all
from staymart.schema import LOG_COLUMNS
from staymart.sources.scratch import materialized
from staymart.sources.tables import KeyedTable, Table

_START = "start"
_LABEL = "translate(string(loaded_at), ' :', 'T-')"
_UNDATED_PARTITIONS = 4


class DeduplicatedLog:
    """Distinct log rows, each with its total `copies`, its latest delivery and its count in it (`delivered`).

    Rows are partitioned by event month, so a merge reads and rewrites only the affected partitions. Merge
    statistics for each delivery are stored in a separate small table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, LOG_COLUMNS, partition_by="month_key")
        self.figures = Table(spark, f"{path}/deliveries")

    def read(self) -> DataFrame:
        return self.table.read().drop("month_key")

    def start(self, train: DataFrame) -> None:
        """Run the initial load unless the table already exists."""
        if not self.table.exists():
            row_counts = train.groupBy(*LOG_COLUMNS).agg(
                F.count("*").alias("copies"), _month_key()
            )
            initial_df = row_counts.selectExpr(
                "*", "copies AS delivered", "CAST(NULL AS timestamp_ntz) AS loaded_at"
            )
            self.table.replace(initial_df, _START)
        self._record_figures()

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert each unprocessed delivery (the rows sharing a `loaded_at`), oldest first."""
        self._record_figures()
        pending = deliveries.join(self.figures.read(), "loaded_at", "left_anti")
        row_counts = pending.groupBy(*LOG_COLUMNS, "loaded_at").agg(
            F.count("*").alias("delivered"), _month_key()
        )
        with materialized(row_counts) as incoming_df, materialized(
            self._with_copies(incoming_df)
        ) as updates_df:
            last_label = ""
            while (
                label := incoming_df.filter(F.expr(_LABEL) > last_label)
                .agg(F.expr(f"min({_LABEL})"))
                .first()[0]
            ):
                self.table.upsert(updates_df.filter(F.expr(_LABEL) == label), label)
                last_label = label
        self._record_figures()

    def history(self) -> DataFrame:
        """Return the merge statistics and resulting table size for each merged delivery."""
        # One row per delivery; the initial load has a null `loaded_at` and sorts first.
        cumulative_window = Window.orderBy("loaded_at")
        return (
            self.figures.read()
            .withColumn("table_rows", F.sum("inserted_rows").over(cumulative_window))
            .withColumn("table_copies", F.sum("delivered_rows").over(cumulative_window))
            .filter("loaded_at IS NOT NULL")
        )

    def _with_copies(self, incoming_df: DataFrame) -> DataFrame:
        """Add each row's cumulative `copies` as of its delivery. Reads affected partitions once for all deliveries."""
        months = [
            month for (month,) in incoming_df.select("month_key").distinct().collect()
        ]
        existing_df = self.table.read(months).select(*LOG_COLUMNS, "copies")
        # The existing row has a null `loaded_at` here and sorts first, followed by one row per delivery.
        cumulative_window = Window.partitionBy(*LOG_COLUMNS).orderBy("loaded_at")
        return (
            union_all(
                [
                    join_null_safe(existing_df, incoming_df, LOG_COLUMNS, "left_semi"),
                    incoming_df,
                ]
            )
            .withColumn(
                "copies",
                F.sum(F.coalesce("delivered", "copies")).over(cumulative_window),
            )
            .filter("loaded_at IS NOT NULL")
        )

    def _record_figures(self) -> None:
        """Record statistics for table versions that have none yet, including those from an interrupted run."""
        last_recorded = max(
            (int(version.label) for version in self.figures.versions()), default=0
        )
        if pending := [
            version
            for version in self.table.versions()
            if version.label and version.number > last_recorded
        ]:
            merge_stats = (
                self.table.read_versions(pending)
                .groupBy("loaded_at")
                .agg(
                    F.expr("sum(delivered) AS delivered_rows"),
                    F.expr("count_if(copies = delivered) AS inserted_rows"),
                    F.expr("count_if(copies > delivered) AS updated_rows"),
                )
            )
            self.figures.append(merge_stats, str(pending[-1].number))


def _month_key() -> Column:
    """Return the event month as yyyyMM. Rows with an invalid or out-of-range time are hashed into a few buckets."""
    event_date = parse_event_time(F.col("date_time")).cast("date")
    hash_bucket = F.pmod(F.hash(*LOG_COLUMNS), F.lit(_UNDATED_PARTITIONS))
    month = F.when(
        event_date.between(CALENDAR_START_DATE, CALENDAR_END_DATE),
        F.year(event_date) * 100 + F.month(event_date),
    )
    return F.coalesce(month, hash_bucket).alias("month_key")
