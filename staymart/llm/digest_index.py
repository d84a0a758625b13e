"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest, with one entry for every distinct text seen so far.
Each batch is reduced to its distinct digests, and the new ones are found with a sort-merge anti-join and appended.
Neither the texts nor the index are shuffled.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.documents import (
    DOCUMENT_KEY,
    get_corpus_sort_order,
    select_key_and_text,
    checkpoint_and_clean_shuffles,
)
from staymart.runtime import default_settings, shuffle_partitions
from staymart.sources.files import Location

ASCII_WHITESPACE = r"[\x20\x09-\x0D]+"
_ENTRY_SCHEMA = "digest binary, keep_id bigint, batch string"


class DigestIndex:
    """Persistent digest index in `folder`, created if it does not exist. Supports one writer at a time.

    Texts are duplicates if they are identical after removing all matches of the `ignored` regex. The regex and
    bucket count are fixed at creation; an existing index uses its stored settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        ignored: str = ASCII_WHITESPACE,
    ):
        self.spark = spark
        self.entries = Location(spark, folder) / "entries"
        settings_file = Location(spark, folder) / "settings.json"
        if not settings_file.exists():
            self.entries.make_folder()
            settings_file.write_text(
                json.dumps(
                    {
                        "buckets": buckets or shuffle_partitions(spark),
                        "ignored": ignored,
                    }
                )
            )
        settings = json.loads(settings_file.read_text())
        self.buckets = settings["buckets"]
        self.ignored = settings["ignored"]

    def deduplicate(self, documents: DataFrame, batch: str) -> DataFrame:
        """Add a batch's new digests to the index and return a keep/drop decision for each row.

        Texts indexed by earlier batches take precedence. Otherwise the row with the longest original text is kept,
        with ties broken by smallest ID (nulls last); among identical rows, exactly one is kept. Null, empty and blank
        texts are duplicates of each other. Reruns with the same batch name, e.g. after a failure, are idempotent:
        they add only missing entries and return the same decisions.

        The result has only `doc_id`, `text_hash`, `keep_id`, `group_size` (rows in this batch with the digest), `kept`
        and `text_sha256`, and is empty for an empty batch. Apply it to the documents with `select_and_deduplicate`.
        """
        hashed_rows = checkpoint_and_clean_shuffles(
            select_key_and_text(documents).select(
                *DOCUMENT_KEY,
                F.unhex(F.sha2(F.regexp_replace("text", self.ignored, ""), 256)).alias(
                    "digest"
                ),
                F.length("text").alias("length"),
                F.monotonically_increasing_id().alias("row"),
            )
        )
        best_row = F.min(
            F.struct(-F.col("length"), *get_corpus_sort_order(), "row")
        ).alias("best")
        # Checkpoint, or the optimizer pushes the anti-join below the aggregation and all duplicates land in one task.
        digest_groups = checkpoint_and_clean_shuffles(
            hashed_rows.groupBy("digest").agg(
                best_row, F.count("*").alias("group_size")
            )
        )
        with self.as_table() as table:
            self._append(
                self.unseen(digest_groups, table).select(
                    "digest", "best.doc_id", F.lit(batch)
                ),
                table,
            )
            decisions = checkpoint_and_clean_shuffles(
                digest_groups.join(
                    self.spark.table(table).hint("merge"), "digest"
                ).select(
                    "digest",
                    "keep_id",
                    "group_size",
                    F.when(F.col("batch") == batch, F.col("best.row")).alias("stays"),
                )
            )
        return hashed_rows.join(decisions, "digest").select(
            *DOCUMENT_KEY,
            "keep_id",
            "group_size",
            F.col("row").eqNullSafe(F.col("stays")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def unseen(self, digests: DataFrame, table: str) -> DataFrame:
        """Return the rows whose `digest` is not in the index. `table` is the name yielded by `as_table`."""
        return digests.join(
            self.spark.table(table).hint("merge"), "digest", "left_anti"
        )

    def compact(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new folder with one file per bucket, so joins can read it without sorting."""
        if Location(self.spark, folder).exists():
            raise FileExistsError(folder)
        compacted = DigestIndex(
            self.spark, folder, buckets or self.buckets, self.ignored
        )
        with self.as_table() as source, compacted.as_table() as target:
            compacted._append(self.spark.table(source), target)
        return compacted

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Register the index files as an external bucketed table, yield its name and drop the table on exit."""
        table = f"digest_index_{uuid.uuid4().int}"
        self.spark.sql(
            f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{folder}}",
            folder=self.entries.path,
        )
        try:
            with default_settings(
                self.spark,
                {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"},
            ):
                yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def _append(self, entries: DataFrame, table: str) -> None:
        # Repartition to match the bucketing, so each append adds at most one file per bucket.
        entries.repartition(self.buckets, "digest").write.insertInto(table)
