"""Analytical jobs on small made-up models, including ties, gaps, thresholds and empty input."""

import datetime as dt

from cityline.plans import analytics
from cityline.schema import AGENCY_SCHEMA, CATEGORY_SCHEMA, LOCATION_SCHEMA, REQUEST_SCHEMA
from cityline.sources.catalog import Tables

T0 = dt.datetime(2020, 6, 1, 8, 0)


def _request(i, agency="A", category=1, location=1, created=T0, closed=None, channel=None):
    return (i, agency, category, location, created, closed, "Open", channel, None, None)


def _tables(spark, requests, agencies=(("A", "Agency A"),), categories=((1, "Noise", None),), locations=None):
    locations = locations or [(1, "1 MAIN ST", "CITY", "BRONX", "10001", None, None)]
    return Tables(
        spark,
        frames={
            "servicerequest": spark.createDataFrame(list(requests), REQUEST_SCHEMA),
            "agency": spark.createDataFrame(list(agencies), AGENCY_SCHEMA),
            "problemcategory": spark.createDataFrame(list(categories), CATEGORY_SCHEMA),
            "incident_location": spark.createDataFrame(list(locations), LOCATION_SCHEMA),
        },
    )


def test_month_gaps_are_not_bridged(spark):
    months = [1, 1, 2, 4, 4, 4, 5]
    t = _tables(spark, [_request(i, created=dt.datetime(2020, m, 5)) for i, m in enumerate(months)])
    got = [tuple(r) for r in analytics.month_over_month(spark, t).collect()]
    assert got == [(1, 2, None, None, None), (2, 1, 2, -1, -50.0), (4, 3, None, None, None), (5, 1, 3, -2, -66.7)]


def test_closure_threshold_and_whole_minutes(spark):
    rows = []
    for i in range(999):
        rows.append(_request(i, agency="A", closed=T0 + dt.timedelta(seconds=119)))
    for i in range(1000):
        rows.append(_request(10_000 + i, agency="B", closed=T0 + dt.timedelta(minutes=90, seconds=59)))
    rows.append(_request(20_000, agency="B", closed=T0 - dt.timedelta(minutes=5)))  # closed before created: ignored
    t = _tables(spark, rows, agencies=[("A", "Agency A"), ("B", "Agency B")])
    got = [tuple(r) for r in analytics.resolution_time_by_agency(spark, t).collect()]
    assert got == [("B", "Agency B", 1000, 1.5, 0.1)]


def test_above_average_ignores_unused_agencies(spark):
    rows = [_request(i, agency=a) for i, a in enumerate(["A", "B", "B", "C", "C", "C"])]
    t = _tables(spark, rows, agencies=[("A", "a"), ("B", "b"), ("C", "c"), ("D", "unused")])
    assert [tuple(r) for r in analytics.above_average_agencies(spark, t).collect()] == [("C", "c", 3)]


def test_blank_missing_and_unknown_channels_are_one_group(spark):
    rows = [_request(i, channel=c) for i, c in enumerate([None, "", "  ", "UNKNOWN", "PHONE", "phone "])]
    t = _tables(spark, rows)
    got = {r["SubmissionChannel"]: (r["TotalRequests"], r["PctOfAllRequests"]) for r in analytics.channel_share(spark, t).collect()}
    assert got == {"UNKNOWN": (4, 66.67), "PHONE": (2, 33.33)}


def test_rankings_with_a_tie_across_third_place(spark):
    totals = {"p": 9, "q": 7, "r": 5, "s": 5, "t": 1}
    categories = [(i + 1, name, None) for i, name in enumerate(totals)]
    rows, n = [], 0
    for cid, (name, count) in enumerate(totals.items(), start=1):
        for _ in range(count):
            rows.append(_request(n, category=cid))
            n += 1
    t = _tables(spark, rows, categories=categories)
    top = [(r["Problem"], r["RankInBorough"]) for r in analytics.top_problems_by_borough(spark, t).collect()]
    dense = [(r["Problem"], r["ComplaintRank"]) for r in analytics.problem_rank_by_borough(spark, t).collect()]
    assert top == [("p", 1), ("q", 2)]
    assert dense == [("p", 1), ("q", 2), ("r", 3), ("s", 3)]


def test_empty_fact_gives_one_row_of_nulls(spark):
    t = _tables(spark, [])
    assert [tuple(r) for r in analytics.date_audit(spark, t).collect()] == [(None, None, None, None)]
    assert analytics.requests_by_borough(spark, t).count() == 0


def test_borough_unknown_covers_missing_location_and_borough(spark):
    locations = [(1, "1 MAIN ST", "CITY", "Bronx", "1", None, None), (2, "2 MAIN ST", "CITY", None, "2", None, None),
                 (3, "3 MAIN ST", "CITY", "BRONX", "3", None, None), (4, "4 MAIN ST", "CITY", "Unspecified", "4", None, None)]
    rows = [_request(i, location=loc) for i, loc in enumerate([1, 2, 3, 4, None, 99])]
    t = _tables(spark, rows, locations=locations)
    got = {r["Borough"]: r["TotalRequests"] for r in analytics.requests_by_borough(spark, t).collect()}
    assert got == {"BRONX": 2, "Unknown": 3, "Unspecified": 1}


def test_year_bounds_ignore_the_session_zone(spark):
    rows = [
        _request(1, created=dt.datetime(2019, 12, 31, 23, 30)),
        _request(2, created=dt.datetime(2020, 1, 1, 0, 0)),
        _request(3, created=dt.datetime(2020, 12, 31, 23, 59, 59)),
        _request(4, created=dt.datetime(2021, 1, 1, 0, 0)),
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [tuple(r)[:2] for r in analytics.month_over_month(spark, _tables(spark, rows)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(1, 1), (12, 1)]
