"""Tests that deduplication shuffles only duplicate candidates and never relies on fingerprints alone."""

import pytest

from staymart import schema
from staymart.core import staging
from staymart.incremental.ledger import EventLedger
from staymart.operators import repeats
from staymart.operators.frames import literal_table
from staymart.plans.extend import filter_new_rows
from staymart.sources.raw import RawTables
from staymart.sources.scratch import ScratchFolder, materialize
from tests.support import assert_same_table, create_df, make_train_row, to_sorted_tuples


def test_unique_rows_are_split_off_without_shuffle(spark, as_on_a_cluster, capsys):
    df = literal_table(
        spark, [(1, 1), (1, 1), (1, 2), (3, None), (None, 3)], "a bigint, b bigint"
    )
    duplicate_fingerprints = materialize(
        repeats.find_duplicate_fingerprints(df, df.columns)
    )
    unique_df, candidates_df = repeats.split_duplicate_candidates(
        df, df.columns, duplicate_fingerprints
    )
    unique_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert to_sorted_tuples(unique_df) == [(1, 2)]
    assert to_sorted_tuples(candidates_df) == [(None, 3), (1, 1), (1, 1), (3, None)]


@pytest.mark.parametrize("limit", [0, 10])
def test_rows_with_colliding_fingerprints_get_distinct_ids(spark, monkeypatch, limit):
    monkeypatch.setattr(repeats, "MAX_BROADCAST_FINGERPRINTS", limit)
    # The hash skips nulls, so these two rows collide.
    colliding_rows = [make_train_row(is_mobile=None), make_train_row(is_package=None)]
    train = create_df(
        spark,
        [
            make_train_row(),
            make_train_row(),
            make_train_row(user_id=2),
            *colliding_rows,
        ],
    )
    numbered = staging.assign_row_ids(train, create_df(spark, [], schema.TEST))
    assert to_sorted_tuples(numbered, "event_id", "source_row_id", "copies") == [
        (1, 1, 2),
        (2, 3, 1),
        (3, 4, 1),
        (4, 5, 1),
    ]
    assert all(path.endswith(".zstd.parquet") for path in numbered.inputFiles())


def test_filter_new_rows_compares_column_values(spark, as_on_a_cluster):
    existing = staging.conform_train(
        create_df(
            spark, [make_train_row(), make_train_row(), make_train_row(is_mobile=None)]
        )
    )
    incoming = staging.conform_train(
        create_df(
            spark,
            [
                make_train_row(),
                make_train_row(is_package=None),
                make_train_row(user_id=2),
            ],
        )
    )
    assert to_sorted_tuples(
        filter_new_rows(incoming, existing), "user_id", "is_package"
    ) == [(1, None), (2, 0)]


def test_deduplication_with_unique_row_bypass_matches_full_aggregation(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    expected = staging.group_duplicates(staging.conform_logs(raw.train, raw.test))
    assert_same_table(staging.deduplicate_logs(raw.train, raw.test), expected)


def test_ledger_detects_existing_events_without_sort_merge_join(
    spark, as_on_a_cluster, tmp_path, monkeypatch, capsys
):
    original_hold = ScratchFolder.hold

    def hold_with_explain(folder, df, *options):
        df.explain()
        return original_hold(folder, df, *options)

    monkeypatch.setattr(ScratchFolder, "hold", hold_with_explain)
    ledger = EventLedger(spark, str(tmp_path))
    ledger.record(
        create_df(
            spark, [make_train_row(), make_train_row(), make_train_row(is_mobile=None)]
        )
    )
    for _ in range(2):
        ledger.record(
            create_df(
                spark,
                [
                    make_train_row(),
                    make_train_row(is_package=None),
                    make_train_row(is_mobile=1),
                ],
            )
        )
    assert "SortMergeJoin" not in capsys.readouterr().out
    stored = to_sorted_tuples(ledger.table.read(), "is_late", "is_mobile", "is_package")
    assert stored == [(False, None, 0), (False, 0, 0), (True, 0, None), (True, 1, 0)]
    assert len(ledger.table.versions()) == 2
