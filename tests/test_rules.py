"""Validation rules on boundary inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetcare.functions.rules import date_rule, number_rule, parse_date, text_rule


def _eval(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw", ["-50", "300", "0", " 1e2 ", "+5", ".5", "5."])
def test_number_rule_accepts(spark, raw):
    assert _eval(spark, lambda c: number_rule(c, "Temperature", -50.0, 300.0), raw) is None


@pytest.mark.parametrize("raw,message", [
    ("", "Temperature is required"), (None, "Temperature is required"),
    ("abc", "Temperature must be a number"), ("NaN", "Temperature must be a number"),
    ("inf", "Temperature must be a number"), ("1d", "Temperature must be a number"),
    (" ", "Temperature must be a number"), ("1_000", "Temperature must be a number"),
    ("12,5", "Temperature must be a number"), ("1e999", "Temperature must be a number"),
    ("-50.01", "Temperature must be at least -50"), ("300.5", "Temperature must be at most 300"),
])
def test_number_rule_rejects(spark, raw, message):
    assert _eval(spark, lambda c: number_rule(c, "Temperature", -50.0, 300.0), raw) == message


def test_large_bounds_print_in_short_form(spark):
    msg = _eval(spark, lambda c: number_rule(c, "Operating hours", 0.0, 1_000_000.0), "1000001")
    assert msg == "Operating hours must be at most 1e+06"


@pytest.mark.parametrize("raw,expected", [("2024-01-05T10:00", "2024-01-05"), ("2024-01-05", "2024-01-05")])
def test_date_rule_uses_first_ten_characters(spark, raw, expected):
    assert str(_eval(spark, parse_date, raw)) == expected


@pytest.mark.parametrize("raw", ["2024", "2024-1-5", "2024-02-30", "05/03/2024", None, " 2024-01-05"])
def test_date_rule_rejects(spark, raw):
    assert _eval(spark, lambda c: date_rule(c, "Scheduled date"), raw) == \
        "Scheduled date must be a date in YYYY-MM-DD format"


def test_text_rule_strips_unicode_white_space(spark):
    assert _eval(spark, lambda c: text_rule(c, "Name", 3), " \tabc\n") is None
    assert _eval(spark, lambda c: text_rule(c, "Name", 3), " 　 ") == "Name is required"
    assert _eval(spark, lambda c: text_rule(c, "Name", 3), "abcd") == "Name must be at most 3 characters"
    assert _eval(spark, lambda c: text_rule(c, "Name", 3, required=False), "  ") is None


@pytest.mark.parametrize("raw,expected", [("4.0", 4), (" 4 ", 4), ("1e0", 1), ("4.5", None), ("abc", None),
                                          ("99999999999999999999", None), ("", None), (None, None)])
def test_whole_ids(spark, raw, expected):
    from fleetcare.functions.rules import whole_id
    assert _eval(spark, whole_id, raw) == expected
