"""Number texts are read from their digits, whatever their length."""

from __future__ import annotations

from decimal import Decimal

from natalflow.functions.text import sql_double_text, sql_is_number, sql_is_whole, sql_truncate_to_long

TEXTS = [
    "34", "-7.9", "34.9999999999999999999", "1e-20", "1e21", "1234567890123456789012345", "9223372036854775807",
    "9223372036854775808", "-9223372036854775808", "1e1", "12.50e1", "1.25e1", ".5", "5.", "0.000000000000000000001e21",
    "10000000", "123456789.5", "0.00001", "-12345678", "3.49999999999999999999e1", "0e999", "0.0e0", "1e-9999", "1E+18",
    "9.223372036854775807e18", "-9.223372036854775809e18", "12345678901234567890123e-5", "3499999999999999999999e-20",
    "0.00012e4", "0.00012e5", "100e-2", "007",
]


def test_whole_and_truncated(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    for r in df.selectExpr("t", f"{sql_is_whole('t')} as whole", f"{sql_truncate_to_long('t')} as n").collect():
        value = Decimal(r.t)
        assert r.whole == (value == value.to_integral_value()), r
        n = int(value)
        assert r.n == (n if -(2**63) <= n < 2**63 else None), r


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("34",), ("34\n",), ("34\r\n",), ("34 ",)], "t string")
    assert [r[0] for r in df.selectExpr(sql_is_number("t")).collect()] == [True, False, False, False]


def test_doubles_have_no_exponent(spark):
    texts = ["1e7", "123456789.5", "3", "0.00001", "-12345678", "1.5e-7", "1e21"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.selectExpr(sql_double_text("t")).collect()]
    assert got == ["10000000.0", "123456789.5", "3.0", "0.00001", "-12345678.0", "0.00000015", "1000000000000000000000.0"]
