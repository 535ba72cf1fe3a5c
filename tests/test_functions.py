"""Test type parsing, hashing and rounding against plain Python reference results."""

from __future__ import annotations

import hashlib
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimstrata.functions import hashing, parsing
from claimstrata.functions.measures import percent, ratio
from claimstrata.operators.frames import create_local_frame

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def evaluate(spark, build_expr, values):
    df = create_local_frame(spark, [(value,) for value in values], "raw string")
    return [row[0] for row in df.selectExpr(build_expr("raw")).collect()]


def check(spark, build_expr, cases):
    assert dict(zip(cases, evaluate(spark, build_expr, cases))) == cases


def test_blank_to_null_trims_only_ascii_spaces(spark):
    cases = {
        " a b ": "a b",
        "007": "007",
        "\tx": "\tx",
        " ": " ",
        " ": None,
        None: None,
    }
    check(spark, parsing.blank_to_null, cases)


def test_date_parsing_requires_valid_date_in_exact_format(spark):
    valid = {
        " 20080229 ": date(2008, 2, 29),
        "00010101": date.min,
        "99991231": date.max,
    }
    invalid = [
        None,
        "",
        "00000000",
        "00000101",
        "20090229",
        "2008011",
        "20080101X",
        "20080101\n",
    ]
    check(spark, parsing.safe_date, valid | dict.fromkeys(invalid))
    invalid = ["2008-2-3", "2008", "2008-02-03T00", "0000-01-01", "20080203"]
    check(
        spark,
        parsing.safe_iso_date,
        {"1582-10-10 ": date(1582, 10, 10)} | dict.fromkeys(invalid),
    )


def test_integer_parsing_accepts_optional_sign_and_ascii_digits(spark):
    valid = {" 12 ": 12, "+3": 3, "007": 7, "-32768": -32768, "0" * 30 + "1": 1}
    invalid = [None, "", "12.0", "32768", "1e1", "+", "\t1", "١٢"]
    check(spark, parsing.safe_smallint, valid | dict.fromkeys(invalid))


def test_amounts_default_to_zero_and_quantities_to_null(spark):
    valid = {
        ".5": "0.50",
        "30.": "30",
        "2.5E1": "25",
        "7.005": "7.01",
        "-7.005": "-7.01",
    }
    valid |= dict.fromkeys(["-0.004", "1e-999999999", "0e99999", "0.00"], "0")
    valid = {raw: Decimal(value) for raw, value in valid.items()}
    invalid = [
        None,
        " ",
        "1,250.00",
        "$40",
        "40-",
        "NaN",
        "Infinity",
        "1d",
        "\t1",
        "1\n",
        "١٢",
        ".",
    ]
    check(spark, parsing.AMOUNT.typed, valid | dict.fromkeys(invalid, 0))
    check(spark, parsing.QUANTITY.typed, valid | dict.fromkeys(invalid))


def test_decimal_overflow_is_checked_after_rounding(spark):
    oversized = [
        "9999999999.995",
        "-10000000000",
        "1e10",
        "1E99999999999",
        "1e2147483647",
    ]
    not_oversized = [
        "9999999999.994",
        "0000000000001",
        "not a number at all",
        "1e9",
        None,
    ]
    cases = dict.fromkeys(oversized, True) | dict.fromkeys(not_oversized, False)
    check(spark, parsing.AMOUNT.any_oversized, cases)
    check(
        spark,
        parsing.QUANTITY.any_oversized,
        {"999999": False, "1000000": True, "1e6": True},
    )


@few_examples
@given(st.lists(st.text("01599.-+e ", max_size=7), min_size=150, unique=True))
def test_amounts_agree_with_python_decimals(spark, values):
    def expected(raw):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", raw):
            return 0
        if abs(Decimal(raw)) >= Decimal("9999999999.995"):
            return None
        return Decimal(raw).quantize(Decimal("0.01"), ROUND_HALF_UP)

    check(spark, parsing.AMOUNT.typed, {raw: expected(raw) for raw in values})
    check(
        spark,
        parsing.AMOUNT.any_oversized,
        {raw: expected(raw) is None for raw in values},
    )


def test_row_serialization_uses_sql_record_quoting(spark):
    cases = {None: "(,)", "": '("","")', "é ": "(é ,é )", "a b": '("a b","a b")'}
    cases |= {
        '"': '("""","""")',
        "\\": r'("\\","\\")',
        "\v": '("\v","\v")',
        ")": '(")",")")',
    }
    check(spark, lambda column: hashing.serialize_row([column, column]), cases)
    hashes = {
        raw: hashlib.md5(serialized.encode()).hexdigest()
        for raw, serialized in cases.items()
    }
    check(spark, lambda column: hashing.row_hash([column, column]), hashes)


def test_sort_key_and_fingerprint_distinguish_all_rows(spark):
    values = [
        "",
        "\0",
        "\0\0",
        "\x001",
        "\1",
        "0",
        "1",
        "a",
        "a\0",
        "a ",
        "Ａ",
        "😀",
        None,
    ]
    pairs = [(a, b) for a in values for b in values]
    df = create_local_frame(spark, pairs[::-1], "a string, b string").selectExpr(
        "*",
        f"{hashing.sort_key('ab')} AS key",
        f"{hashing.fingerprint('ab')} AS digest",
    )
    rows = df.orderBy("key").collect()
    assert [(row.a, row.b) for row in rows] == pairs
    assert len({row.digest for row in rows}) == len(pairs)


@pytest.mark.parametrize(
    ("amount", "count", "expected"),
    [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("1.00", 3, "0.33"),
        ("5.00", 0, None),
    ],
)
def test_ratio_rounds_half_away_from_zero(spark, amount, count, expected):
    df = create_local_frame(
        spark, [(Decimal(amount), count)], "amount decimal(18,2), n bigint"
    )
    assert df.select(ratio("amount", "n", 18, 2)).first()[0] == (
        expected and Decimal(expected)
    )


def test_percent_is_exact_near_rounding_boundary_for_large_counts(spark):
    df = create_local_frame(
        spark, [(10**14 + d, 16 * 10**14) for d in (-1, 0)], "a bigint, b bigint"
    )
    assert [str(row[0]) for row in df.select(percent("a", "b", 1)).collect()] == [
        "6.2",
        "6.3",
    ]
