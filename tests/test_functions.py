"""Column functions and rankings on small hand-made rows, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cityline.functions import (
    calendar_ok,
    date_format_ok,
    folded,
    parse_coordinate,
    parse_wallclock,
    round_ratio,
    whole_minutes,
)
from cityline.operators.grouping import fold_groups
from cityline.operators.ranking import dense_rank_within, peer_count_rank


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rows = [(1005, 1000, 2), (-1005, 1000, 2), (1, 3, 2), (2, 3, 1), (5, 0, 1), (-15, 10, 0), (999949, 10000, 2)]
    df = spark.createDataFrame(rows, "n bigint, d bigint, s int")
    got = [
        df.where(F.col("s") == s).select(round_ratio("n", "d", s)).collect()
        for s in (0, 1, 2)
    ]
    flat = {s: [r[0] for r in g] for s, g in zip((0, 1, 2), got)}
    assert flat[2] == [1.01, -1.01, 0.33, 99.99]
    assert flat[1] == [0.7, None]
    assert flat[0] == [-2.0]


def test_whole_minutes_drop_seconds_and_ignore_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [
                (dt.datetime(2020, 1, 1, 0, 0, 59), dt.datetime(2020, 1, 1, 0, 1, 58)),
                (dt.datetime(2020, 3, 8, 2, 30, 0), dt.datetime(2020, 3, 8, 4, 0, 0)),
                (dt.datetime(2020, 1, 1, 0, 1, 59), dt.datetime(2020, 1, 1, 0, 0, 0)),
            ],
            "a timestamp_ntz, b timestamp_ntz",
        )
        assert [r[0] for r in df.select(whole_minutes("a", "b")).collect()] == [0, 90, -1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_date_validity_and_parsing(spark):
    texts = [
        "02/30/2020 01:00:00 AM",  # valid format, impossible day
        "02/29/2021 01:00:00 AM",  # not a leap year
        "02/29/2020 12:00:00 am",  # lower-case marker, midnight
        "1/5/2020 1:00:00 AM",  # unpadded
        " 03/08/2020 02:30:00 AM ",  # inside a daylight-saving gap, padded with spaces
        "03/08/2020 02:30:00 AM\n",  # trailing newline
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(date_format_ok("t"), calendar_ok("t"), parse_wallclock("t")).collect()
    assert [r[0] for r in rows] == [True, True, True, False, True, False, False, None]
    assert [r[1] for r in rows] == [False, False, True, False, True, False, False, None]
    assert [r[2] for r in rows] == [
        None,
        None,
        dt.datetime(2020, 2, 29, 0, 0),
        None,
        dt.datetime(2020, 3, 8, 2, 30),
        None,
        None,
        None,
    ]


def test_coordinates(spark):
    texts = ["90", "90.0000001", ".5", "4e1", "N/A", "40.1234567895", "40.1234567901", "-73.5", " 41 ", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_coordinate("t")).collect()]
    assert got[0] == Decimal("90.000000000")
    assert got[1] == Decimal("90.000000100")
    assert got[2:5] == [None, None, None]
    assert got[5] == got[6] == Decimal("40.123456790")
    assert got[7] == Decimal("-73.500000000")
    assert got[8] == Decimal("41.000000000")
    assert got[9] is None


def test_fold_groups_merge_case_accents_and_trailing_spaces(spark):
    df = spark.createDataFrame(
        [("Café", 1), ("CAFE", 2), ("cafe ", 3), ("Bronx", 4), ("BRONX", 5), ("UNKNOWN", 6), ("Unknown", 7), (None, 8)],
        "p string, n bigint",
    )
    got = {r["p"]: r["n"] for r in fold_groups(df, ["p"], [F.sum("n").alias("n")]).collect()}
    assert got == {"CAFE": 6, "BRONX": 9, "UNKNOWN": 13, None: 8}


def test_folded_equality(spark):
    df = spark.createDataFrame([("Café", "CAFE "), ("a", "b"), ("x\t", "x")], "a string, b string")
    assert [r[0] for r in df.select(folded("a") == folded("b")).collect()] == [True, False, False]


def test_three_rankings(spark):
    df = spark.createDataFrame([("B", "p", 9), ("B", "q", 7), ("B", "r", 5), ("B", "s", 5), ("B", "t", 1)], "b string, p string, n bigint")
    peer = {r["p"]: r["rank"] for r in peer_count_rank(df, ["b"], "n", "rank").collect()}
    dense = {r["p"]: r["rank"] for r in dense_rank_within(df, ["b"], "n", "rank").collect()}
    assert peer == {"p": 1, "q": 2, "r": 4, "s": 4, "t": 5}
    assert dense == {"p": 1, "q": 2, "r": 3, "s": 3, "t": 4}
