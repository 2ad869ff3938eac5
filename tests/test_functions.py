"""Test the scalar SQL expressions against Python's exact arithmetic and datetime handling."""

import math
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest

from payladder.functions import dates, exact, parsing
from payladder.functions.expressions import literal
from tests.building import make_df, rows_of


def evaluate(spark, schema, cases, expression):
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    values = rows_of(make_df(spark, schema, rows).selectExpr(expression))
    return {case: value for case, (value,) in zip(cases, values, strict=True)}


def test_literals_round_trip(spark):
    lima_tz = timezone(timedelta(hours=-5))
    values = (
        "it's",
        "back\\slash\\",
        "${java.version}",
        "a\nb\t%_",
        "",
        "商事 😀",
        None,
        True,
        -7,
        Decimal("0.015"),
    )
    values += (date(2025, 6, 30), datetime(2025, 6, 30, 23, 30, 0, 1, tzinfo=lima_tz))

    assert rows_of(
        spark.range(1).selectExpr(
            *(f"{literal(v)} AS c{i}" for i, v in enumerate(values))
        )
    ) == [values]


def test_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        literal(datetime(2025, 6, 30))


def test_percentages_round_half_away_from_zero(spark):
    rng = random.Random(1)
    cases = [
        (1, 20_000),
        (-1, 20_000),
        (1, -20_000),
        (201, 20_000),
        (5, 0),
        (None, 1),
        (2**63 - 1, 2**62),
    ]
    cases += [
        (rng.randint(-(10**12), 10**12), rng.randint(-(10**digits), 10**digits))
        for digits in range(1, 18)
    ]

    def expected_percent(numerator, denominator):
        if numerator is None or not denominator:
            return None
        basis_points = Fraction(10_000 * numerator, denominator)
        return (
            math.copysign(math.floor(abs(basis_points) + Fraction(1, 2)), basis_points)
            / 100
        )

    assert evaluate(spark, "a BIGINT, b BIGINT", cases, exact.percent("a", "b")) == {
        c: expected_percent(*c) for c in cases
    }


@pytest.mark.parametrize("threshold", ["0.15", "0.2", "0.8", "1.25"])
def test_compare_ratio_is_exact_at_threshold_boundaries(spark, threshold):
    denominators = [
        sign * 20 * random.Random(digits).randint(1, 10**digits)
        for digits in range(13)
        for sign in (1, -1)
    ]
    cases = [
        (int(denom * Fraction(threshold)) + offset, denom)
        for denom in denominators
        for offset in (-1, 0, 1)
    ]

    actual = evaluate(
        spark,
        "a BIGINT, b BIGINT",
        [*cases, (1, 0)],
        exact.compare_ratio("a", "b", ">=", threshold),
    )

    assert actual == {
        case: Fraction(*case) >= Fraction(threshold) for case in cases
    } | {(1, 0): None}


def test_to_cents_rounds_to_nearest_cent(spark):
    expected = {
        0.29: 29,
        -0.29: -29,
        1.006: 101,
        9_999_999_999_999.99: 10**15 - 1,
        math.inf: None,
        math.nan: None,
    }
    assert evaluate(spark, "a DOUBLE", list(expected), exact.to_cents("a")) == expected


def test_format_decimal_omits_exponents_and_trailing_zeros(spark):
    expected = {
        1_200_000_000: "12000000",
        1_050: "10.5",
        -300: "-3",
        0: "0",
        -1: "-0.01",
        10_000: "100",
        None: None,
    }
    assert (
        evaluate(spark, "a BIGINT", list(expected), exact.format_decimal("a", 2))
        == expected
    )


def test_integers_and_amounts_are_parsed_strictly(spark):
    invalid = dict.fromkeys(
        [
            "",
            " ",
            "TBD",
            "1e3",
            "12,500.00",
            "1.",
            ".5",
            "5\n",
            "\t5",
            "٣",
            "1" * 14,
            "- 1",
            None,
        ]
    )
    integers = {" 5 ": 5, "+5": 5, "-007": -7, "9" * 13: 10**13 - 1}
    cases = [*integers, "4.50", *invalid]

    assert evaluate(
        spark, "t STRING", cases, parsing.parse_integer("t")
    ) == integers | invalid | {"4.50": None}
    assert evaluate(
        spark, "t STRING", cases, parsing.parse_amount("t")
    ) == integers | invalid | {"4.50": 4.5}


def test_parse_timestamp_requires_valid_datetime_with_offset(spark):
    valid = [
        "2025-06-30T23:30:00-05:00",
        "2024-02-29T00:00:00.000001Z",
        "2025-01-01T00:00:00.5+05:45",
    ]
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-06-30T24:00:00Z",
        "2025-06-30T23:59:60Z",
        "2025-06-30T10:00:00",
    ]
    invalid += [
        "2025-06-30",
        "2025-06-30 10:00:00Z",
        "2025-06-30T10:00:00.1234567Z",
        "2025-06-30T10:00:00Z\n",
        None,
    ]

    actual = evaluate(spark, "t STRING", valid + invalid, parsing.parse_timestamp("t"))

    assert actual == {
        text: datetime.fromisoformat(text) for text in valid
    } | dict.fromkeys(invalid)


def test_date_in_zone_uses_requested_time_zone(spark):
    timestamps = [
        datetime(2025, 4, 1, 2, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]

    utc_dates = evaluate(spark, "t TIMESTAMP", timestamps, dates.date_in_zone("t"))
    lima_dates = evaluate(
        spark, "t TIMESTAMP", timestamps, dates.date_in_zone("t", "America/Lima")
    )

    assert list(utc_dates.values()) == [date(2025, 4, 1), date(1969, 12, 31)]
    assert list(lima_dates.values()) == [date(2025, 3, 31), date(1969, 12, 31)]
