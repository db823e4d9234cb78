"""Constrained writing, merging of members and updates, on small made-up tables."""

import datetime as dt
import os

import pytest

from cityline.plans.model_audit import duplicate_categories, duplicate_locations, foreign_key_audit, primary_key_audit, relationship_audit
from cityline.plans.model_writer import merge_members, write_constrained_model
from cityline.plans.updates import apply_request_updates
from cityline.schema import AGENCY_SCHEMA, CATEGORY_SCHEMA, LINES_SCHEMA, LOCATION_SCHEMA, REQUEST_SCHEMA, SOURCE_HEADER, STAGING_COLUMNS, STAGING_SCHEMA
from cityline.sources.catalog import Tables

DAY = dt.datetime(2020, 1, 1)


def request(key, agency="AG1", category=1, location=1, created=DAY, status="Open", closed=None, text=None):
    return (key, agency, category, location, created, closed, status, "PHONE", None, text)


@pytest.fixture
def model(spark):
    requests = [request(1), request(1), request(2, "ag1 "), request(3, "NONE"), request(4, category=9), request(5, location=None)]
    requests += [request(6, location=8), request(7), request(7, status="Closed"), request(8, created=None), request(9, text="é" * 40000)]
    requests += [request(10, category=2, location=2), request(11, category=3)]
    return Tables(
        spark,
        frames={
            "agency": spark.createDataFrame([("AG1", "One"), ("B", None), ("C", "c"), ("c ", "other")], AGENCY_SCHEMA),
            "problemcategory": spark.createDataFrame([(1, "Noise", None), (2, "NOISE ", None), (3, "x" * 256, None)], CATEGORY_SCHEMA),
            "incident_location": spark.createDataFrame([(1, "A ST", None, None, None, None, None), (2, "a st", None, None, None, None, None)], LOCATION_SCHEMA),
            "servicerequest": spark.createDataFrame(requests, REQUEST_SCHEMA),
        },
    )


def test_rows_that_break_a_rule_are_set_apart(spark, model, scratch):
    expected = {("agency", 4, 0, 3, 1), ("problemcategory", 3, 0, 1, 2), ("incident_location", 2, 0, 0, 2), ("servicerequest", 13, 1, 8, 4)}
    assert {tuple(r) for r in write_constrained_model(model, scratch).collect()} == expected
    assert {tuple(r) for r in write_constrained_model(model, scratch).collect()} == expected  # adds nothing
    stored = Tables(spark, scratch)
    assert sorted(r["request_id"] for r in stored.servicerequest.collect()) == [1, 2, 5, 10]
    assert stored.servicerequest.schema == REQUEST_SCHEMA
    rejects = spark.read.parquet(os.path.join(scratch, "rejects", "servicerequest.parquet"))
    reasons = {(r["request_id"], *r["reasons"]) for r in rejects.collect()}
    assert reasons == {
        (3, "no parent in agency"),
        (4, "no parent in problemcategory"),
        (6, "no parent in incident_location"),
        (7, "repeated key"),
        (8, "missing created_date"),
        (9, "too long resolution_description"),
        (11, "no parent in problemcategory"),
    }


def test_merged_members_leave_no_duplicates(spark, model, scratch):
    moved = {tuple(r) for r in merge_members(model, os.path.join(scratch, "once")).collect()}
    assert moved == {("problemcategory", 2, 1, 1), ("incident_location", 2, 1, 1)}
    merged = Tables(spark, os.path.join(scratch, "once"), frames={"agency": model.agency})
    assert merged.servicerequest.count() == 13
    assert {r["category_id"] for r in merged.servicerequest.collect()} == {1, 3, 9}
    assert merge_members(merged, os.path.join(scratch, "twice")).count() == 0


def test_audits_of_a_model_with_known_faults(spark, model):
    assert tuple(relationship_audit(spark, model).first()) == (1, 1, 1)  # the null location is no orphan
    assert {(r["COLUMN_NAME"], r["OrphanRows"]) for r in foreign_key_audit(spark, model).collect()} == {
        ("agency_code", 1), ("category_id", 1), ("location_id", 1)
    }
    assert {(r["TABLE_NAME"], r["NullKeys"], r["DuplicateKeys"]) for r in primary_key_audit(spark, model).collect()} == {
        ("agency", 0, 2), ("problemcategory", 0, 0), ("incident_location", 0, 0), ("servicerequest", 0, 4)
    }
    assert [tuple(r) for r in duplicate_categories(spark, model).collect()] == [("NOISE ", None, 2)]
    assert [tuple(r) for r in duplicate_locations(spark, model).collect()] == [("A ST", None, None, None, None, None, 2)]


def record(key, status="Open", closed="", text=""):
    values = dict.fromkeys(STAGING_COLUMNS, "") | {"unique_key": key, "status": status, "closed_date": closed, "resolution_description": text}
    return tuple(values[c] for c in STAGING_COLUMNS)


def test_latest_version_of_each_request_counts(spark):
    closed = "02/01/2020 10:00:00 AM"
    staging = [record("1", "Staged"), record(" 2 ", "Same", text="t"), record("2", "Same", text="t"), record("3", "A"), record("3", "B"), record("4", "Bad", "02/30/2020 10:00:00 AM")]
    staging += [record("5", "Closed", closed), record("77", "Not stored"), record("x6", "No number")]
    files = {("b.csv", 1): ["1,Early", "6,First"], ("a.csv", 2): ["1,Later", "6,Line 3", "6,Line 4"], ("c.csv", 2): ["6,Larger name"]}
    lines = []
    for (name, hour), rows in files.items():
        texts = [",".join(SOURCE_HEADER)] + [",".join(record(*row.split(","))) for row in rows]
        lines += [(name, n, text, dt.datetime(2026, 1, 1, hour)) for n, text in enumerate(texts, 1)]
    stored = [request(k, status="Stored") for k in (1, 2, 3, 4, 5, 6, 6, 8)]
    t = Tables(
        spark,
        frames={
            "servicerequest": spark.createDataFrame(stored, REQUEST_SCHEMA),
            "request_extract": spark.createDataFrame(staging, STAGING_SCHEMA),
            "extract_lines": spark.createDataFrame(lines, LINES_SCHEMA),
        },
    )
    rows = apply_request_updates(spark, t).collect()
    assert sorted((r["RequestID"], r["Status"]) for r in rows) == [
        (1, "Later"), (2, "Same"), (3, "Stored"), (4, "Stored"), (5, "Closed"), (6, "Larger name"), (6, "Larger name"), (8, "Stored"),
    ]
    assert {r["ClosedDate"] for r in rows} == {None, dt.datetime(2020, 2, 1, 10)}
    assert all(r["CreatedDate"] == DAY and r["SubmissionChannel"] == "PHONE" for r in rows)
