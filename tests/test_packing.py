"""Check that integer packing preserves values and sort order."""

from itertools import product
from unittest.mock import patch

from pyspark.sql import functions as F

from staymart import schema
from staymart.core import staging
from staymart.operators.frames import literal_table
from staymart.operators.packing import Packing
from tests.support import create_df, make_train_row


def test_packing_preserves_values_and_order_across_full_bigint_range(spark):
    values = {
        "small": (-1, 0, 2, None),
        "absent": (None,),
        "lowest": (-(2**63), -(2**63) + 1, None),
        "whole_word": (0, 2**63 - 2, None),
        "too_wide": (-(2**63), 2**63 - 1, None),
        "highest": (2**63 - 1, None),
    }
    expected = list(product(*values.values()))
    df = literal_table(
        spark, reversed(expected), ", ".join(f"{name} bigint" for name in values)
    )
    packing = Packing.of(df)
    assert packing.columns == ["_word_0", "_word_1", "too_wide", "_word_2"]
    sorted_df = packing.pack(df).orderBy(*map(F.asc_nulls_last, packing.columns))
    assert [
        tuple(row) for row in packing.unpack(sorted_df).select(*values).collect()
    ] == expected


def test_assign_row_ids_packs_code_columns_before_sorting(spark):
    with patch.object(
        staging, "running_totals", wraps=staging.running_totals
    ) as running_totals_spy:
        staging.assign_row_ids(
            create_df(spark, [make_train_row()]), create_df(spark, [], schema.TEST)
        )
    assert set(running_totals_spy.call_args.args[0].columns) & set(
        staging.COPIED_COLUMNS
    ) == {"orig_destination_distance"}
