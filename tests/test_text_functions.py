"""Column helpers for dump text: stripping, integer parsing, genre tokens and rating rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cinelake.functions.text import WHITESPACE, genre_tokens, is_nullable_int_text, parse_nullable_int, \
    strip_text, to_rating


def test_strip_removes_exactly_pythons_whitespace(spark):
    others = ["\u200b", "\ufeff", "\u180e", "x"]  # not whitespace for str.strip()
    values = [w + "a b" + w for w in WHITESPACE] + [o + "a" + o for o in others]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strip_text("s")).collect()]
    assert got == [v.strip() for v in values]


def test_integer_text_rules(spark):
    cases = {"\\N": (True, None), "00120": (True, 120), "+5": (True, 5), "-5": (True, -5), "2147483647": (True, 2147483647),
             "2147483648": (False, None), "": (False, None), "19x9": (False, None), "1.5": (False, None),
             "1_000": (False, None), "1e2": (False, None), "90 min": (False, None), "\uff11\uff19\uff19\uff10": (False, None),
             "+": (False, None), " 12": (False, None)}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r[0]: (r[1], r[2]) for r in df.select(
        "v", is_nullable_int_text(F.col("v")), parse_nullable_int(F.col("v"))).collect()}
    assert got == cases


def test_genre_tokens_keep_empty_pieces(spark):
    df = spark.createDataFrame([("A,A",), ("Drama,",), (",,",), ("",), (" Noir , Heist ",)], "g string")
    got = [r[0] for r in df.select(genre_tokens(F.col("g"))).collect()]
    assert got == [["A", "A"], ["Drama", ""], ["", "", ""], [""], ["Noir", "Heist"]]


def test_rating_rounds_half_away_from_zero(spark):
    values = ["4.25", "5.04", "5.05", "-4.25", "9.94", "9.95", "99.99", "-9.95"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "r decimal(4,2)")
    got = [r[0] for r in df.select(to_rating(F.col("r"))).collect()]
    assert got == [Decimal("4.3"), Decimal("5.0"), Decimal("5.1"), Decimal("-4.3"), Decimal("9.9"), None, None, None]
