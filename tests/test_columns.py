import math

import duckdb
from pyspark.sql import functions as F

from rarefield.functions.columns import is_finite, parse_decimal, parse_item, uniform


def test_item_payloads(spark):
    cases = {
        " 42": 42, "+42": 42, "042": 42, "42\r\n": 42, "\t7": 7, "-3": -3,
        "9223372036854775807": 9223372036854775807,
        "-9223372036854775808": -9223372036854775808,
        "42.0": None, "1e3": None, "0x2a": None, "4_2": None, "٧": None,
        "−7": None, "9223372036854775808": None, " 7": None, "": None,
        "  ": None, "n/a": None, "NaN": None, "+-4": None, "12 34": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r["p"]: r["i"] for r in df.select("p", parse_item(F.col("p")).alias("i")).collect()}
    assert got == cases


def test_decimal_fields(spark):
    cases = {
        " 1e-3 ": 0.001, "+2.50": 2.5, "7": 7.0, "5.": 5.0, "-0.5E+2": -50.0,
        "nan": None, "inf": None, "0x1p3": None, "−1.25": None, "": None,
        "1e999": None, "12.5e": None, ".5": None, "1d": None, "NULL": None, "1,5": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r["p"]: r["v"] for r in df.select("p", parse_decimal(F.col("p")).alias("v")).collect()}
    assert got == cases


def test_finite(spark):
    df = spark.createDataFrame(
        [(float("nan"),), (float("inf"),), (float("-inf"),), (None,), (1.0,), (-1.7976931348623157e308,)],
        "x double",
    )
    assert [r[0] for r in df.select(is_finite(F.col("x"))).collect()] == [
        False, False, False, False, True, True,
    ]


def test_uniform_matches_duckdb_and_is_uniform(spark):
    df = spark.range(0, 2000).select(
        F.col("id"), uniform(42, "reservoir", F.lit(501), F.col("id")).alias("u")
    )
    mine = {r["id"]: r["u"] for r in df.collect()}
    theirs = dict(
        duckdb.sql(
            "SELECT i, ('0x' || substr(md5('42:reservoir:501:' || i), 1, 13))::BIGINT::DOUBLE"
            " / 4503599627370496.0 FROM range(2000) t(i)"
        ).fetchall()
    )
    assert mine == theirs
    values = list(mine.values())
    assert all(0.0 <= v < 1.0 for v in values)
    assert abs(sum(values) / len(values) - 0.5) < 0.05
    assert math.isclose(sorted(values)[1000], 0.5, abs_tol=0.06)
