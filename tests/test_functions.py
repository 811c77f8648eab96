"""Tests for type casting, calendar and rounding rules. The invalid values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import floor

from cartlake.frames import create_report_df
from cartlake.functions.dates import (
    calendar_columns,
    from_wall_clock_seconds,
    to_wall_clock_seconds,
)
from cartlake.functions.exact import rounded_mean, rounded_double_mean
from cartlake.functions.geo import normalize_place_name, great_circle_km
from cartlake.functions.typed import BIGINT, INT, MONEY, DOUBLE, TIMESTAMP

INVALID_NUMBERS = dict.fromkeys(
    [None, "", " ", ".", "-", "12,50", "$5", "NaN", "1d", "0x10", "1 2", "٣", "1.2.3"]
)
INVALID_TIMESTAMPS = dict.fromkeys(
    [None, "", "now", "2025-02-30", "31/01/2025", "0000-01-01", "2025-01-01 24:00:00"]
)
PARSE_CASES = {
    INT: INVALID_NUMBERS
    | {" 3 ": 3, "3.7": 3, "-3.7": -3, "+05": 5, "-.5": 0, "4.": 4, "2." + "9" * 30: 2}
    | {"2147483647.9": 2147483647, "2147483648": None, "-2147483648": -2147483648},
    BIGINT: INVALID_NUMBERS
    | {"9223372036854775807": 2**63 - 1, "9223372036854775808": None},
    DOUBLE: INVALID_NUMBERS
    | {" 1.500 ": 1.5, "-.25": -0.25, "9" * 400: None, "0." + "0" * 400: 0.0},
    MONEY: INVALID_NUMBERS
    | {
        "19.905": Decimal("19.91"),
        "-19.905": Decimal("-19.91"),
        " 5. ": Decimal(5),
        "0" * 50 + "1": Decimal(1),
    }
    | {
        "9999999999.99": Decimal("9999999999.99"),
        "9999999999.995": None,
        "10000000000": None,
    },
    TIMESTAMP: INVALID_TIMESTAMPS
    | {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10T02:30:00 ": datetime(2024, 3, 10, 2, 30),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSE_CASES, ids=lambda kind: kind.sql_type)
def test_casts_valid_strings_and_returns_null_for_invalid(spark, configure, kind, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = create_report_df(spark, zip(PARSE_CASES[kind]), "text string")
    assert dict(df.selectExpr("text", kind.read("text")).collect()) == PARSE_CASES[kind]


def test_calendar_uses_iso_weeks_and_starts_the_week_on_sunday(spark):
    df = create_report_df(
        spark, [(date(2024, 12, 31),), (date(2025, 1, 5),)], "day date"
    )
    assert df.select(calendar_columns("day")).collect() == [
        (
            20241231,
            date(2024, 12, 31),
            2024,
            4,
            12,
            "December",
            1,
            31,
            3,
            "Tuesday",
            False,
        ),
        (20250105, date(2025, 1, 5), 2025, 1, 1, "January", 1, 5, 1, "Sunday", True),
    ]


def test_wall_clock_seconds_ignore_daylight_saving(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59),
    ]
    df = create_report_df(spark, zip(timestamps), "moment timestamp_ntz")
    actual = df.select(
        to_wall_clock_seconds("moment"),
        from_wall_clock_seconds(to_wall_clock_seconds("moment")),
    ).collect()
    assert actual == [
        ((timestamp - datetime(1970, 1, 1)).total_seconds(), timestamp)
        for timestamp in timestamps
    ]


@pytest.mark.parametrize(
    ("scores", "mean"),
    [([4, 4, 4, 5], "4.3"), ([-4, -4, -4, -5, None], "-4.3"), ([None], None)],
)
def test_rounded_mean_rounds_half_away_from_zero(spark, scores, mean):
    df = create_report_df(spark, zip(scores), "score int")
    assert df.agg(rounded_mean("score", 1).cast("string")).first()[0] == mean


@pytest.mark.parametrize(
    ("values", "mean"),
    [([-21.85555, -21.85555, -21.85555, -21.85556], -21.855553), ([1e30, 3e30], 2e30)],
)
def test_rounded_double_mean_handles_ties_and_large_values(spark, values, mean):
    df = create_report_df(spark, zip(values), "value double")
    assert df.agg(rounded_double_mean("value", 6)).first()[0] == pytest.approx(
        mean, rel=1e-15
    )


def test_normalizes_place_name_variants(spark):
    expected = {
        "São João": "sao joao",
        "Sa\u0303o-JOA\u0303O ": "sao joao",
        "Łódź": "łodz",
        " - ": None,
        None: None,
    }
    df = create_report_df(spark, zip(expected), "name string")
    assert dict(df.select("name", normalize_place_name("name")).collect()) == expected


def test_great_circle_distance_handles_antipodes_and_nulls(spark):
    df = create_report_df(
        spark,
        [(10.0, 20.0, -10.0, -160.0), (None, 0.0, 1.0, 1.0)],
        "a double, b double, c double, d double",
    )
    assert df.select(floor(great_circle_km(*"abcd"))).collect() == [(20015,), (None,)]
