import math

import pytest
from pyspark.sql import functions as F

from blotter.functions.dates import report_date
from blotter.functions.rules import age_band, age_band_rule, closed_flag
from blotter.functions.text import (
    canonical_name,
    code_of_line,
    collapse_spaces,
    description_of_line,
    mo_pieces,
    mo_tokens,
    parse_money,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("01/08/2020 12:00:00 AM", "2020-01-08"),
        ("12/31/2019 11:59:00 PM", "2019-12-31"),
        ("1/8/2020 12:00:00 AM", None),
        ("2020-01-08T00:00:00", None),
        ("", None),
        (None, None),
        ("13/40/2020 12:00:00 AM", None),
        ("01/08/2020 12:00:00 AM ", None),
        ("02/29/2020 07:15:00 PM", "2020-02-29"),
        ("02/29/2021 12:00:00 AM", None),
        ("02/30/2020 12:00:00 AM", None),
        ("01/08/2020 00:00:00 AM", None),
        ("01/08/2020 13:00:00 PM", None),
        ("01/08/2020 12:60:00 AM", None),
    ],
)
def test_report_date_accepts_only_the_published_form(spark, text, expected):
    got = one(spark, report_date(F.col("v")), text)
    assert (got.isoformat() if got else None) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_report_date_never_raises(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert one(spark, report_date(F.col("v")), "not a date") is None
        assert one(spark, parse_money(F.col("v")), "N/A") is None
        assert one(spark, description_of_line(F.col("v")), "0100") is None
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_mo_tokens_split_on_runs_of_white_space(spark):
    assert one(spark, mo_tokens(F.col("v")), " 0100  0200 \t0300 ") == ["0100", "0200", "0300"]
    assert one(spark, mo_tokens(F.col("v")), None) is None
    assert one(spark, mo_pieces(F.col("v")), "0100  0200") == ["0100", "", "0200"]


@pytest.mark.parametrize(
    "line, code, description",
    [
        ("0100 Handgun shown", "0100", "Handgun shown"),
        ("0100  two spaces ", "0100", " two spaces "),
        ("0344", "0344", None),
        ("", "", None),
        ("0500 text\r", "0500", "text\r"),
    ],
)
def test_code_line_is_cut_at_the_first_space(spark, line, code, description):
    assert one(spark, code_of_line(F.col("v")), line) == code
    assert one(spark, description_of_line(F.col("v")), line) == description


@pytest.mark.parametrize(
    "text, value",
    [("$54,321", 54321.0), (" $29,754 ", 29754.0), ("31,525", 31525.0), ("$77966.00", 77966.0),
     ("$250,000+", None), ("-", None), ("N/A", None), (None, None)],
)
def test_parse_money(spark, text, value):
    assert one(spark, parse_money(F.col("v")), text) == value


def test_names_and_addresses(spark):
    assert one(spark, collapse_spaces(F.col("v")), "  300  CORONADO     PL ") == "300 CORONADO PL"
    assert one(spark, canonical_name(F.col("v")), " Peñasco Flats ") == "PEÑASCO FLATS"


def test_age_bands_and_closure_flag(spark):
    ages = [None, -1, 0, 1, 17, 18, 24, 25, 64, 65, 120]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(age_band(F.col("age"))).collect()]
    rule = age_band_rule()
    assert got == [rule(a) for a in ages]
    assert got[3:] == ["Kids", "Kids", "Young Adults", "Young Adults", "Adults", "Adults", "Elderly", "Elderly"]
    st = spark.createDataFrame([("UNK",), ("Invest Cont",), ("Arrest Made",), (None,)], "s string")
    assert [r[0] for r in st.select(closed_flag(F.col("s"))).collect()] == [0, 0, 1, 1]
    assert [r[0] for r in st.select(closed_flag(F.col("s"), False)).collect()] == [0, 0, 1, 0]
