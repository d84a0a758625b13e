"""Staging layer: conform both logs to one typed schema and add row IDs, duplicate markers and quality flags.

No rows are dropped. Exact duplicates are collapsed into one row with a count for every shuffle, and are
expanded again only when building the staging table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.dates import parse_event_time, parse_stay_date
from staymart.functions.quality import QUALITY_RULES, quality_flag, quality_issue_count
from staymart.operators.frames import code_boundary, union_all
from staymart.operators.numbering import running_totals, add_running_totals
from staymart.operators.packing import Packing
from staymart.operators.repeats import (
    find_duplicate_fingerprints,
    split_duplicate_candidates,
)
from staymart.operators.skew import replicate_rows
from staymart.runtime import run_concurrently
from staymart.schema import LOG_COLUMNS
from staymart.sources.scratch import materialize

TEXT_COLUMNS = ("date_time", "srch_ci", "srch_co")
COPIED_COLUMNS = tuple(name for name in LOG_COLUMNS if name not in TEXT_COLUMNS)

# Rows that match on these columns are duplicates. Unparseable timestamps all become null, so they match too.
DEDUP_KEY = ("source_dataset", "event_ts", "srch_ci", "srch_co", *COPIED_COLUMNS)

INTERACTION_COLUMNS = (
    "source_dataset",
    "source_row_id",
    "event_ts",
    "checkin_date",
    "checkout_date",
    "raw_srch_ci",
    "raw_srch_co",
    *COPIED_COLUMNS,
    "duplicate_rank",
    "duplicate_group_size",
)
QUALITY_COLUMNS = (*QUALITY_RULES, "quality_issue_count")
_EVENT_DATE = "date(event_ts)"


def _with_parsed_dates(rows: DataFrame, event_ts: Column) -> DataFrame:
    return rows.withColumns(
        {
            "event_ts": event_ts,
            "checkin_date": parse_stay_date(F.col("srch_ci")),
            "checkout_date": parse_stay_date(F.col("srch_co")),
        }
    ).withColumn("event_date", F.expr(_EVENT_DATE))


def _conform_log(log: DataFrame, dataset: str, event_ts: Column) -> DataFrame:
    return _with_parsed_dates(
        log.withColumn("source_dataset", F.lit(dataset)), event_ts
    )


def conform_train(train: DataFrame) -> DataFrame:
    """Add `source_dataset`, the event timestamp and date, and the stay dates. Unparseable values become null."""
    return _conform_log(train, "train", parse_event_time(F.col("date_time")))


def _conform_test(test: DataFrame) -> DataFrame:
    test = test.withColumn("srch_co", F.col("srch_co").cast("string"))
    return _conform_log(test, "test", F.col("date_time")).drop("date_time")


def conform_logs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both logs using the `conform_train` schema, filling missing columns with null."""
    return conform_train(train).unionByName(
        _conform_test(test), allowMissingColumns=True
    )


def _deduplicate_with_count(
    rows: DataFrame, key: Sequence[str], count_column: str
) -> DataFrame:
    """Deduplicate conformed rows on `key`, storing each group's row count in `count_column`.

    The stay dates are aggregated rather than grouped on. As grouping keys, they would let Spark push
    downstream filters to the scan, where it would reparse the strings for every reference to a date.
    """
    date_aggs = (
        F.any_value(name).alias(name) for name in ("checkin_date", "checkout_date")
    )
    return rows.groupBy(*key).agg(
        *date_aggs,
        F.count("*").alias(count_column),
        F.expr(_EVENT_DATE).alias("event_date")
    )


def group_duplicates(rows: DataFrame) -> DataFrame:
    """Collapse conformed rows to one row per duplicate group, with the group size."""
    return _deduplicate_with_count(rows, DEDUP_KEY, "duplicate_group_size")


def _split_train(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the raw train log into unique rows, duplicate candidates and rows without a valid timestamp.

    A valid timestamp has only one string representation, so any duplicates in the first two subsets are exact.
    """
    train = train.select(*LOG_COLUMNS)
    has_valid_ts = parse_event_time(F.col("date_time")).isNotNull()
    unique, candidates = split_duplicate_candidates(
        train, LOG_COLUMNS, materialize(find_duplicate_fingerprints(train, LOG_COLUMNS))
    )
    # Codegen boundaries keep processing of the two small subsets out of the loop that scans the full log.
    return (
        unique.filter(has_valid_ts),
        code_boundary(candidates).filter(has_valid_ts),
        code_boundary(train.filter(~has_valid_ts)),
    )


def _split_test(test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw test log into unique rows and duplicate candidates, ignoring `id`."""
    dedup_columns = [name for name in LOG_COLUMNS if name in test.columns]
    return split_duplicate_candidates(
        test,
        dedup_columns,
        materialize(find_duplicate_fingerprints(test, dedup_columns)),
    )


def deduplicate_logs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Deduplicate both logs like `group_duplicates`, but avoid shuffling train rows known to be unique."""
    unique, candidates, invalid_ts_rows = _split_train(train)
    duplicate_groups = group_duplicates(
        conform_logs(candidates.unionByName(invalid_ts_rows), test)
    )
    singletons = (
        conform_train(unique)
        .selectExpr("*", "1L AS duplicate_group_size")
        .select(*duplicate_groups.columns)
    )
    return code_boundary(duplicate_groups.unionByName(singletons))


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Conform and deduplicate delivered rows, keeping the record with the earliest `loaded_at` in each group."""
    date_columns = ("event_date", "checkin_date", "checkout_date")
    return (
        conform_train(deliveries)
        .groupBy(*DEDUP_KEY, *date_columns, "loaded_at")
        .agg(
            F.min("date_time").alias("date_time"),
            F.count("*").alias("duplicate_group_size"),
        )
        .groupBy(*DEDUP_KEY, *date_columns)
        .agg(
            F.min(F.struct("loaded_at", "date_time", "duplicate_group_size")).alias(
                "first"
            )
        )
        .select(*DEDUP_KEY, *date_columns, "first.*")
    )


def with_quality_flags(rows: DataFrame) -> DataFrame:
    """Add the quality flags and issue count to conformed rows. Requires a `duplicate_group_size` column."""
    flagged = rows.withColumns({name: quality_flag(name) for name in QUALITY_RULES})
    return flagged.withColumn("quality_issue_count", quality_issue_count())


def assign_row_ids(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row per group of identical raw rows, with its size in `copies` and the IDs of its first row.

    `source_row_id` is the `id` for test rows and the position in value-sorted order for train rows, so it is
    independent of input order. `event_id` is a running count of rows with `duplicate_rank` 1 in that order,
    test log first. A single sort produces both. It runs on packed codes and raw date strings, which are
    unpacked and parsed afterwards.
    """
    (
        (unique_train, train_candidates, invalid_ts_rows),
        (unique_test, test_candidates),
        packing,
    ) = run_concurrently(
        train.sparkSession,
        lambda: _split_train(train),
        lambda: _split_test(test),
        lambda: Packing.of(conform_logs(train, test).select(*COPIED_COLUMNS)),
    )
    candidate_counts = train_candidates.groupBy(*LOG_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    train_groups = candidate_counts.unionByName(
        unique_train.selectExpr("*", "1L AS copies")
    ).selectExpr(
        "*",
        "'train' AS source_dataset",
        "1L AS duplicate_rank",
        "copies AS duplicate_group_size",
    )
    test_groups = _conform_test(unique_test).selectExpr(
        "*", "1L AS copies", "1L AS duplicate_rank", "1L AS duplicate_group_size"
    )
    ranked_groups = _rank_duplicates(
        materialize(
            _count_exact_duplicates(conform_logs(invalid_ts_rows, test_candidates)),
            compact=True,
        )
    )
    all_groups = union_all([train_groups, test_groups, ranked_groups]).select(
        *train_groups.columns, "id", "event_ts"
    )
    event_ts = F.coalesce("event_ts", parse_event_time(F.col("date_time")))
    numbered = running_totals(
        packing.pack(all_groups),
        [
            "source_dataset",
            F.asc_nulls_last("id"),
            *get_train_sort_order(packing.columns),
        ],
        {
            "train_rows": F.expr("if(source_dataset = 'train', copies, 0)"),
            "event_id": F.expr("if(duplicate_rank = 1, 1, 0)"),
        },
        lambda rows: _with_parsed_dates(packing.unpack(rows), event_ts).drop(
            "date_time"
        ),
    )
    source_row_id = F.expr("if(source_dataset = 'train', train_rows - copies + 1, id)")
    return numbered.withColumn("source_row_id", source_row_id).drop("train_rows", "id")


def _count_exact_duplicates(rows: DataFrame) -> DataFrame:
    return _deduplicate_with_count(rows, ("id", "date_time", *DEDUP_KEY), "copies")


def _rank_duplicates(groups: DataFrame) -> DataFrame:
    """Rank duplicates that differ only in `id` or in the raw string of an unparseable timestamp."""
    ranked = add_running_totals(
        groups, DEDUP_KEY, ["id", F.asc_nulls_last("date_time")], ["copies"]
    )
    return ranked.selectExpr(
        *groups.columns,
        "copies_so_far - copies + 1 AS duplicate_rank",
        "copies_total AS duplicate_group_size"
    )


def get_train_sort_order(codes: Sequence[str] = COPIED_COLUMNS) -> list[Column]:
    """Return the sort order for assigning train row IDs: raw date strings, then packed or unpacked `codes`."""
    return [
        (
            F.asc_nulls_first(name)
            if name == "orig_destination_distance"
            else F.asc_nulls_last(name)
        )
        for name in (*TEXT_COLUMNS, *codes)
    ]


def stage_interactions(numbered: DataFrame) -> DataFrame:
    """Build the staging table: add quality flags and expand the `assign_row_ids` output to one row per raw row."""
    return (
        replicate_rows(with_quality_flags(numbered), "copies", "copy")
        .withColumns(
            {
                name: F.col(name) + F.col("copy")
                for name in ("source_row_id", "duplicate_rank")
            }
        )
        .withColumnsRenamed({"srch_ci": "raw_srch_ci", "srch_co": "raw_srch_co"})
        .select(*INTERACTION_COLUMNS, *QUALITY_COLUMNS)
    )


def stage_destinations(destinations: DataFrame) -> DataFrame:
    """Rename the key column of the destination features to match the core layer."""
    return destinations.withColumnRenamed("srch_destination_id", "destination_id")
