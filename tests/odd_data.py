"""Small synthetic raw tables that cover as many edge cases as possible.

A third of the rows are duplicates of one row and another third belong to one user. Code columns have low
cardinality, so rows tie on many sort keys, and any column can be null. Timestamps fall on and around the session
timeout, midnight and a daylight saving time transition. The malformed dates and CSV lines are synthetic too.
"""

import random
from datetime import date, datetime, timedelta

from staymart import schema
from tests.support import make_test_row, make_train_row

_CODE_VALUES = {
    "site_name": (2, 11),
    "posa_continent": (0, 3),
    "user_location_country": (0, 66),
    "user_location_region": (5, 348),
    "user_location_city": (-3, 0, 7, 8, 9, 4000),
    "user_id": (-5, 0, 2**53 + 1, 2**53 + 2, *range(2, 30)),
    "is_mobile": (0, 1),
    "is_package": (0, 1),
    "channel": (0, 1, 9),
    "srch_adults_cnt": (0, 1, 2, 2, 4),
    "srch_children_cnt": (0, 0, 2),
    "srch_rm_cnt": (0, 1, 1, 1, 2),
    "srch_destination_id": (0, 800, 801, 802, 803, 2**40),
    "srch_destination_type_id": (1, 6),
    "is_booking": (0, 0, 1),
    "cnt": (1, 1, 2, 300),
    "hotel_continent": (2, 6),
    "hotel_country": (8, 50),
    "hotel_market": (0, 600, 601, 602),
    "hotel_cluster": tuple(range(8)),
}
_SESSION_STARTS = (
    "2012-12-31 23:30",
    "2013-03-10 01:30",
    "2013-04-30 23:30",
    "2014-03-09 01:30",
    "2014-07-31 23:00",
    "2016-12-31 23:00",
)
_EVENT_GAPS_SECONDS = (
    0,
    0,
    1,
    59,
    900,
    901,
    1799,
    1800,
    1801,
    3600,
    3601,
    7200,
    7260,
    86_400,
    30 * 86_400,
)
_MALFORMED_TIMESTAMPS = (
    None,
    "",
    "unknown",
    "2014-02-30 10:00:00",
    "2014-03-10",
    "2014-03-10T10:00:00",
    "2014-03-10 24:00:00",
    "é",
)
_MALFORMED_DATES = (
    None,
    "",
    "2014",
    "2014-07",
    "20140705",
    "2014-02-30",
    "05.07.2014",
    "2014-07-05\n",
    "2014年7月5日",
    "x" * 3000,
)


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    random_rows = [_random_train_row(rng) for _ in range(400)]
    hot_keys = {"user_id": 1, "user_location_city": 4000, "srch_destination_id": 800}
    skewed_rows = [_random_train_row(rng) | hot_keys for _ in range(400)]
    malformed_rows = [
        make_train_row(timestamp, user_id=2)
        for timestamp in _MALFORMED_TIMESTAMPS
        for _ in range(4)
    ]
    train_rows = (
        random_rows
        + skewed_rows
        + [make_train_row(is_booking=1)] * 400
        + malformed_rows
        + random_rows[:30]
        + [{}, {}]
    )
    rng.shuffle(train_rows)
    return {
        "train_log": train_rows,
        "test_log": _generate_test_rows(rng),
        "train_late": _generate_late_arriving_rows(rng, train_rows),
        "destinations": _generate_destinations(rng),
        "csv_lines": _generate_csv_lines(),
        "mart_registry": _REGISTRY,
    }


def _random_codes(rng: random.Random) -> dict:
    values = {name: rng.choice(options) for name, options in _CODE_VALUES.items()}
    values["orig_destination_distance"] = rng.choice(
        (None, None, 0.0, 100.0, round(rng.uniform(1, 9000), 4))
    )
    return {
        name: None if rng.random() < 0.05 else value for name, value in values.items()
    }


def _random_event_time(rng: random.Random) -> datetime:
    return datetime.fromisoformat(rng.choice(_SESSION_STARTS)) + timedelta(
        seconds=sum(rng.choices(_EVENT_GAPS_SECONDS, k=2))
    )


def _random_stay_dates(rng: random.Random, event_time: datetime) -> tuple[date, date]:
    checkin = event_time.date() + timedelta(
        days=rng.choice((-1, 0, 1, 2, 7, 8, 30, 31, 90, 91, 121, 70_000))
    )
    return checkin, checkin + timedelta(
        days=rng.choice((-1, 0, 1, 2, 3, 4, 7, 8, 14, 15))
    )


def _random_date_string(rng: random.Random, day: date) -> str | None:
    variants = (
        f" {day} ",
        f"{day} 00:00:00",
        f"{day.year}-{day.month}-{day.day}",
        rng.choice(_MALFORMED_DATES),
    )
    return rng.choice(variants) if rng.random() < 0.3 else str(day)


def _random_train_row(rng: random.Random) -> dict:
    event_time = _random_event_time(rng)
    checkin, checkout = (
        _random_date_string(rng, day) for day in _random_stay_dates(rng, event_time)
    )
    timestamp = (
        rng.choice(_MALFORMED_TIMESTAMPS) if rng.random() < 0.05 else str(event_time)
    )
    return make_train_row(
        timestamp, srch_ci=checkin, srch_co=checkout, **_random_codes(rng)
    )


def _generate_test_rows(rng: random.Random) -> list[dict]:
    ids = rng.sample(range(-50, 10_000), 180)
    rows = [make_test_row(row_id) for row_id in ids[:60]] + [{"id": 2**40}]
    for row_id in ids[60:]:
        event_time = _random_event_time(rng)
        checkin, checkout = _random_stay_dates(rng, event_time)
        dates = {
            "date_time": event_time,
            "srch_ci": _random_date_string(rng, checkin),
            "srch_co": checkout,
        }
        rows.append(make_test_row(row_id, **dates, **_random_codes(rng)))
    return rows


def _generate_late_arriving_rows(
    rng: random.Random, train_rows: list[dict]
) -> list[dict]:
    pool = (
        [_random_train_row(rng) for _ in range(120)]
        + train_rows[:40]
        + [make_train_row("2015-06-01 10:00:00", user_id=99), {}]
    )
    return [
        row
        | {"source_file": f"late_{day}.csv", "loaded_at": datetime(2015, 3, day, 2, 30)}
        for day in (9, 8, 1)
        for row in rng.choices(pool, k=90) + pool[-2:]
    ]


def _generate_destinations(rng: random.Random) -> list[dict]:
    def random_features() -> dict:
        return {
            name: rng.gauss(-2, 1 / position)
            for position, name in enumerate(schema.FEATURE_COLUMNS, start=1)
        }

    vectors = (
        [random_features()] * 20
        + [random_features() for _ in range(38)]
        + [random_features() | {"d149": None}, {}]
    )
    rng.shuffle(vectors)
    return [
        vector | {"srch_destination_id": 801 + index}
        for index, vector in enumerate(vectors)
    ]


def _make_valid_csv_line(user_id: object) -> str:
    return f"2014-03-10 12:00:00,2,3,66,348,4000,100.5,{user_id},0,0,9,2014-04-01,2014-04-03,2,0,1,800,1,1,3,2,50,600,7"


def _generate_line_variants(line: str) -> list[str]:
    edge_case_fields = (
        '"soon, ""any"" week"',
        '"never closed',
        'a "late, quote"',
        '"' + '""' * 5000 + '"',
        " padded ",
    )
    return [
        *(
            line,
            "",
            " ",
            "," * 23,
            line[:40],
            line + ",surplus,",
            line * 60,
            ",".join(schema.LOG_COLUMNS),
        ),
        ",".join(f'"{field}"' for field in line.split(",")),
        *(line.replace("2014-04-01", text) for text in edge_case_fields),
        *(
            line.replace("100.5", text)
            for text in ('""', "NaN", "1e999", "1.5d", "-.5", "1E3", "\ufffd41")
        ),
        *(
            line.replace("4000", text)
            for text in ("+7", " 7", "7.0", "\u0667", str(2**63), str(-(2**63)))
        ),
    ]


def _generate_csv_lines() -> list[dict]:
    files = {
        ("train a.csv", "train"): _generate_line_variants(_make_valid_csv_line(1))
        + _generate_line_variants(_make_valid_csv_line(2)),
        ("train=b%.csv", "train"): [
            _make_valid_csv_line(user_id) for user_id in (3, "", "x")
        ],
        ("train_header_only.csv", "train"): [],
        ("test.csv", "test"): [
            "1,2015-01-02 03:04:05" + ",1" * 10 + ",2015-02-01,2015-02-02" + ",1" * 8,
            "2,soon",
            "",
        ],
        ("destinations.csv", "destinations"): [
            "800" + ",-2.5" * 149,
            "801,-2.5",
            "802,high",
        ],
    }
    return [
        {"file_name": name, "line_no": line_no, "dataset": dataset, "line": line}
        for (name, dataset), lines in files.items()
        for line_no, line in enumerate(["a,header", *lines], start=1)
    ]


_REGISTRY = [
    {
        "mart_name": "mart_product_daily",
        "time_column": "date_key",
        "metrics": [
            "sum__bookings",
            "sum__bookings",
            None,
            "SUM__bookings",
            "sum__Bookings",
            "sum_bookings",
            "__",
            "",
        ],
    },
    {
        "mart_name": "mart_retention_cohort",
        "time_column": "cohort_month",
        "metrics": ["max__cohort_month", "count__cohort_month"],
    },
    {
        "mart_name": "mart_channel_platform",
        "time_column": "channel",
        "metrics": ["avg__package_booking_share", "sum___bookings"],
    },
    {
        "mart_name": "mart_user_360",
        "time_column": "",
        "metrics": ["min__days_since_last_booking", "avg__a__b"],
    },
    {"mart_name": "mart_trip_profile", "time_column": "Year_Month", "metrics": None},
    {
        "mart_name": "../mart; DROP",
        "time_column": "date_key",
        "metrics": ["sum__bookings"],
    },
]
