"""Value-level tests for column expressions, with ANSI mode on and off."""

import pytest
from pyspark.sql import functions as F

from lagoa.functions import keys, months, numbers
from lagoa.functions.arrays import median
from tests.support import make_df, settings


@pytest.fixture(autouse=True, params=["true", "false"])
def ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def evaluate(spark, function, inputs, data_type="string"):
    df = make_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return dict(df.select("x", function(F.col("x"))).collect())


def test_parse_int(spark):
    valid = {
        "12": 12,
        "0": 0,
        "03": 3,
        "+7": 7,
        "-3": -3,
        " \t12\r\n": 12,
        "12.7": 12,
        "-12.7": -12,
        "1.234": 1,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 40 + "5": 5,
    }
    invalid = [
        "",
        " ",
        "n/d",
        "7,0",
        "1e3",
        "1.2.3",
        "1 2",
        "2147483648",
        "-",
        ".5",
        "1 .5",
    ]
    invalid += ["١٢", "\x011", "1\x01", "1\xa0"]
    expected = valid | dict.fromkeys([*invalid, None])
    assert evaluate(spark, numbers.parse_int, expected) == expected


def test_parse_decimal_comma(spark):
    valid = {
        "0,5": 0.5,
        " 12.5\t": 12.5,
        "1e3": 1000,
        "-1": -1,
        "+2,5E-1": 0.25,
        "1.000": 1,
    }
    invalid = [
        "1.024,5",
        "",
        ",",
        "NaN",
        "Infinity",
        "1e50",
        "5f",
        "0x10",
        "100 Mbps",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, numbers.parse_decimal_comma, expected) == expected


def test_parse_decimal_comma_with_thousands_separator(spark):
    expected = {
        "1.024,5": 1024.5,
        " 1.000 ": 1000,
        "2.000.000": 2_000_000,
        "0.500": 0.5,
        "12.5": 12.5,
        "1000.000": 1000,
        "1.00,5": None,
    }
    assert (
        evaluate(spark, lambda x: numbers.parse_decimal_comma(x, "."), expected)
        == expected
    )


def test_non_finite_numbers_become_null(spark):
    expected = {
        1.5: 1.5,
        -1e308: -1e308,
        float("inf"): None,
        float("-inf"): None,
        None: None,
    }
    assert evaluate(spark, numbers.finite, expected, "double") == expected
    assert spark.range(1).select(numbers.finite(F.lit(float("nan")))).first()[0] is None


def test_year_month_key_with_out_of_range_values(spark):
    expected = {3: 202403, 12: 202412, 0: 202400, 123: 202412, -1: None, None: None}
    actual = evaluate(
        spark, lambda x: keys.year_month_key(F.lit(2024), x), expected, "int"
    )
    assert actual == expected
    years = {23: 2301, -5: -501, 99_999_999: None}
    assert (
        evaluate(spark, lambda x: keys.year_month_key(x, F.lit(1)), years, "int")
        == years
    )


def test_month_index_is_consecutive_across_years(spark):
    expected = {202401: 202402, 202411: 202412, 202412: 202501}

    def next_month(key):
        return months.month_key_from_index(months.month_index(key) + 1)

    assert evaluate(spark, next_month, expected, "int") == expected


def test_only_safe_hash_key_distinguishes_null_positions(spark):
    values = [
        ("ABC", "DEF", None),
        ("ABC", None, "DEF"),
        (None, "ABC", "DEF"),
        (None, None, None),
    ]
    df = make_df(spark, [*values, ("ABC", "DEF", "")], "a string, b string, c string")
    hashes, safe_hashes = zip(
        *df.select(keys.hash_key(*"abc"), keys.safe_hash_key(*"abc")).collect()
    )
    assert hashes[:4] == (599895104, 599895104, 599895104, 42)
    assert len(set(safe_hashes)) == 5


def test_hash_key_stays_negative_for_min_int_hash(spark):
    df = make_df(spark, [(-1_206_686_999,)], "x int")
    assert tuple(df.select(F.hash("x"), keys.hash_key("x")).first()) == (
        -(2**31),
        -(2**31),
    )


def test_array_median(spark):
    df = make_df(spark, [([],), ([4],), ([9, 2],), ([9, 1, 2],)], "x array<bigint>")
    assert [row[0] for row in df.select(median(F.col("x"))).collect()] == [
        None,
        4,
        5.5,
        2,
    ]
