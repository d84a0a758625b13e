"""Tests for scalar column functions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType

from staymart.functions.csv_fields import field_count, split_fields, try_cast_field
from staymart.functions.dates import (
    date_key,
    date_from_key,
    in_calendar,
    parse_event_time,
    parse_stay_date,
)
from staymart.functions.trips import LEAD_TIME_BUCKETS, STAY_LENGTH_BUCKETS, bucketize
from staymart.operators.frames import literal_table


def assert_function_outputs(
    spark, function, cases: dict, data_type: str = "string"
) -> None:
    input_df = literal_table(spark, [(value,) for value in cases], f"value {data_type}")
    results = (
        input_df.select(function(F.col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )
    assert dict(zip(cases, results)) == cases


def test_event_time_requires_exact_format_and_valid_timestamp(spark):
    invalid = (
        None,
        "",
        "2014-03-09",
        "2014-3-9 02:30:00",
        " 2014-03-09 02:30:00",
        "2014-03-09 02:30:00\n",
    )
    invalid += (
        "2014-03-09 02:30:00.5",
        "2014-02-29 00:00:00",
        "2014-03-09 23:59:60",
        "0000-01-01 00:00:00",
    )
    valid = {
        "2014-03-09 02:30:00": datetime(2014, 3, 9, 2, 30),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
    }
    assert_function_outputs(spark, parse_event_time, valid | dict.fromkeys(invalid))


def test_stay_date_ignores_surrounding_spaces_and_trailing_time(spark):
    valid = ("2014-07-05", "2014-7-5", "  2014-07-05 ", "2014-07-05 13:00:00")
    invalid = (None, "", "2014", "2014-07", "20140705", "2014-02-30")
    invalid += ("2014-07-05 noon", "2014-07-05T13", "٢٠١٤-٠٧-٠٥")
    assert_function_outputs(
        spark,
        parse_stay_date,
        dict.fromkeys(valid, date(2014, 7, 5)) | dict.fromkeys(invalid),
    )


def test_calendar_bounds_are_inclusive(spark):
    cases = {
        date(2012, 12, 31): False,
        date(2013, 1, 1): True,
        date(2016, 12, 31): True,
        date(2017, 1, 1): False,
    }
    assert_function_outputs(
        spark, lambda _: in_calendar("value"), cases | {None: None}, "date"
    )


def test_date_keys_round_trip(spark):
    assert_function_outputs(
        spark,
        lambda _: date_key("value"),
        {date(2016, 2, 29): 20160229, None: None},
        "date",
    )
    assert_function_outputs(
        spark,
        lambda _: date_from_key("value"),
        {20160229: date(2016, 2, 29), None: None},
        "bigint",
    )


def test_bucket_boundaries(spark):
    lead_cases = {
        None: None,
        -1: None,
        1: "same_next_day",
        2: "2_7",
        7: "2_7",
        30: "8_30",
        90: "31_90",
        91: "91_plus",
    }
    stay_cases = {0: None, 1: "1", 3: "2_3", 4: "4_7", 14: "8_14", 15: "15_plus"}
    assert_function_outputs(
        spark, lambda _: bucketize("value", LEAD_TIME_BUCKETS), lead_cases, "bigint"
    )
    assert_function_outputs(
        spark, lambda _: bucketize("value", STAY_LENGTH_BUCKETS), stay_cases, "bigint"
    )


# Synthetic CSV lines, mostly deliberate edge cases.
CSV_PARSING_CASES = {
    "a,,b,": ["a", "", "b", ""],
    '"a,b",c': ["a,b", "c"],
    '"say ""hi"", twice",""': ['say "hi", twice', ""],
    'a"b,c"d': ['a"b', 'c"d'],
    '"a"b,c': ["ab", "c"],
    'a,"open,to the end': ["a", "open,to the end"],
    ' "a,b"': [' "a', 'b"'],
    '"' + '"",' * 20_000 + '",x': ['",' * 20_000, "x"],
}


def test_split_fields_and_field_count_are_consistent(spark):
    assert_function_outputs(spark, split_fields, CSV_PARSING_CASES)
    assert_function_outputs(
        spark,
        field_count,
        {line: len(fields) for line, fields in CSV_PARSING_CASES.items()} | {"": 0},
    )


def test_numeric_casts_require_well_formed_finite_values(spark):
    integers = {"+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    integers |= dict.fromkeys((str(2**63), "7.0", " 7", "1e3", "٧", "-"))
    doubles = {"1.5": 1.5, "-.5": -0.5, "7": 7.0, "1e3": 1000.0}
    doubles |= dict.fromkeys(("NaN", "inf", "1e999", "1.5d", "0x1p3", "."))
    assert_function_outputs(
        spark, lambda text: try_cast_field(text, LongType()), integers
    )
    assert_function_outputs(
        spark, lambda text: try_cast_field(text, DoubleType()), doubles
    )


@pytest.mark.usefixtures("spark")
def test_cast_to_unsupported_type_raises():
    with pytest.raises(ValueError, match="boolean"):
        try_cast_field(F.col("value"), BooleanType())
