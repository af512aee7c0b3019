"""Tests for cleaning, parsing, natural keys and money arithmetic against Python references."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from tests.support.awkward import compute_natural_key
from tests.support.builders import create_df, sale, settings
from tillhouse.functions.measures import (
    correlation,
    divide_to_cents,
    regression_slope,
    parse_unrounded_amount,
)
from tillhouse.functions.parsing import parse, parse_failure_reason
from tillhouse.functions.sql_functions import register_sql_functions
from tillhouse.plans.staging import KEYED_ENTITIES, compute_natural_keys

UNREADABLE, OVERSIZED = "unreadable", "oversized"

# SQL type -> input text -> parsed value or failure reason. The malformed inputs are synthetic.
PARSING_CASES = {
    "int": {
        " 7 ": 7,
        "+7": 7,
        "007": 7,
        "-0": 0,
        "0" * 40 + "1": 1,
        "-2147483648": -(2**31),
        "2147483648": OVERSIZED,
        "9" * 60: OVERSIZED,
        "7.5": UNREADABLE,
        "7.": UNREADABLE,
        "1e3": UNREADABLE,
        "\t7": UNREADABLE,
        "7\n": UNREADABLE,
        "٣": UNREADABLE,
        "-": UNREADABLE,
    },
    "decimal(3,1)": {
        " 1.25 ": Decimal("1.3"),
        "-1.25": Decimal("-1.3"),
        "1.24" + "9" * 60: Decimal("1.2"),
        ".5": Decimal("0.5"),
        "+5.": Decimal(5),
        "12E-1": Decimal("1.2"),
        "0e999": Decimal(0),
        "1e-999999999": Decimal(0),
        "99.94": Decimal("99.9"),
        "99.95": OVERSIZED,
        "1e999999999": OVERSIZED,
        "1e99999999999999": OVERSIZED,
        "NaN": UNREADABLE,
        "1,5": UNREADABLE,
        ".": UNREADABLE,
        "1.2.3": UNREADABLE,
        "1d": UNREADABLE,
        "٣": UNREADABLE,
    },
    "date": {
        " 5/4/2021 ": date(2021, 5, 4),
        "05/04/2021": date(2021, 5, 4),
        "2/29/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "2/29/2023": UNREADABLE,
        "13/1/2021": UNREADABLE,
        "0/1/2021": UNREADABLE,
        "1/1/21": UNREADABLE,
        "1/1/0000": UNREADABLE,
        "2021-01-02": UNREADABLE,
        "1/1/2021 10:00": UNREADABLE,
    },
}


def round_to_cents(value: Fraction) -> Decimal:
    """Round to two decimal places, with ties rounded away from zero."""
    cents = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value >= 0 else -cents).scaleb(-2)


def create_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_only_spaces_are_trimmed(spark):
    cleaned = {
        None: None,
        "": None,
        "  ": None,
        " a b ": "a b",
        "\t": "\t",
        " \xa0A\n": "\xa0A\n",
    }
    df = create_text_df(spark, cleaned).selectExpr("text", parse("text", "string"))
    assert dict(df.collect()) == cleaned


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("sql_type", PARSING_CASES)
def test_parsing_returns_value_or_failure_reason(spark, sql_type, ansi):
    expected = {
        None: None,
        "": None,
        "  ": None,
        "\t": UNREADABLE,
        **PARSING_CASES[sql_type],
    }
    columns = ("text", parse("text", sql_type), parse_failure_reason("text", sql_type))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        rows = create_text_df(spark, expected).selectExpr(*columns).collect()
    assert {text: reason or value for text, value, reason in rows} == expected
    assert all(value is None for _, value, reason in rows if reason)


def test_natural_keys_match_python_reference(spark):
    emails = (
        "ann@x.example",
        " ANN@X.example ",
        "\tann@x.example",
        None,
        " ",
        "<NULL>",
        "ÄΣ|İ",
    )
    rows = [
        sale(i, customer_email=email, product_name=email)
        for i, email in enumerate(emails)
    ]
    keys = {
        row_id: keys
        for row_id, *keys in compute_natural_keys(create_df(spark, rows)).collect()
    }
    for row_id, row in enumerate(rows):
        assert keys[row_id] == [
            compute_natural_key(row, entity) for entity in KEYED_ENTITIES.values()
        ]
    assert keys[0] == keys[1] != keys[2]
    assert keys[3] == keys[4] == keys[5]


def test_quotients_are_rounded_only_once(spark):
    rng = Random(1)
    cases = [
        ("87295.65", 10),
        ("-0.05", 10),
        ("0.05", -10),
        ("4999999.99", 10**9),
        ("0", 3),
    ]
    cases += [(f"{rng.uniform(-99, 99):.2f}", rng.randint(1, 40)) for _ in range(500)]
    quotient = divide_to_cents("CAST(text AS decimal(28,2))", "count")
    df = spark.createDataFrame([*cases, ("1", 0)], "text string, count bigint")
    expected = [round_to_cents(Fraction(text) / count) for text, count in cases]
    assert [row[0] for row in df.selectExpr(quotient).collect()] == [*expected, None]


def test_unrounded_amounts_divide_exactly(spark):
    cases = [
        ("0.0099", 2),
        ("0.009" + "9" * 40, 2),
        ("-0.0149 ", 3),
        ("0.015", 3),
        ("1.2345e2", 2),
    ]
    quotient = divide_to_cents(parse_unrounded_amount("text"), "count")
    rows = (
        spark.createDataFrame(cases, "text string, count int")
        .selectExpr(quotient)
        .collect()
    )
    assert [row[0] for row in rows] == [
        round_to_cents(Fraction(text) / count) for text, count in cases
    ]


@pytest.mark.parametrize(
    ("rows", "x", "y", "expected"),
    [
        (9, "id", "7 - 2 * id", (-2, -1)),
        (9, "id", "0.1D", (0, None)),
        (9, "0.1D", "id", (None, None)),
        (1, "id", "id", (None, None)),
        (0, "id", "id", (None, None)),
    ],
)
def test_statistics_of_constant_or_missing_values_are_null(spark, rows, x, y, expected):
    stats = (
        spark.range(rows).selectExpr(regression_slope(x, y), correlation(x, y)).first()
    )
    assert tuple(stats) == pytest.approx(expected)


def test_cleaning_rules_work_as_sql_functions(spark):
    register_sql_functions(spark)
    row = spark.sql(
        """SELECT clean_text(' a '), parse_int('007'), parse_money('1.005'), parse_number('x'),
                  parse_date('5/4/2021'), key_text(' Ann '), key_text('')"""
    ).first()
    assert tuple(row) == (
        "a",
        7,
        Decimal("1.01"),
        None,
        date(2021, 5, 4),
        "ann",
        "<null>",
    )
