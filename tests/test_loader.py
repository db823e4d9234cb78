"""Batched loading on small made-up tables: order, resumption, guards and idempotence."""

import datetime as dt
import os

import pytest

from cityline.plans.batch import typed_with_source
from cityline.plans.ingest import write_key_ordered_staging
from cityline.schema import (
    AGENCY_SCHEMA,
    CATEGORY_SCHEMA,
    LOCATION_SCHEMA,
    PROGRESS_SCHEMA,
    REQUEST_SCHEMA,
    STAGING_COLUMNS,
    STAGING_SCHEMA,
)
from cityline.sources.catalog import Tables


def staging_row(key, agency="AG1", name="Agency One", problem="Noise", detail="Loud", address="1 MAIN ST", borough="BRONX",
                lat="40.1", lon="-73.2", created="01/02/2020 10:00:00 AM", closed="", status="Open", city="CITY", zip_code="10001"):
    # Made-up staging record; unnamed source columns stay blank.
    values = dict.fromkeys(STAGING_COLUMNS, "")
    values.update(
        unique_key=key, agency=agency, agency_name=name, problem=problem, problem_detail=detail,
        incident_address=address, city=city, borough=borough, incident_zip=zip_code, latitude=lat, longitude=lon,
        created_date=created, closed_date=closed, status=status, open_data_channel_type="PHONE",
    )
    return tuple(values[c] for c in STAGING_COLUMNS)


@pytest.fixture
def base(spark):
    frames = {
        "agency": spark.createDataFrame([("AG1", "Agency One"), ("DHS", "Shelter Ops")], AGENCY_SCHEMA),
        "problemcategory": spark.createDataFrame([(5, "Noise", "Loud")], CATEGORY_SCHEMA),
        "incident_location": spark.createDataFrame([(7, "1 MAIN ST", "CITY", "BRONX", "10001", None, None)], LOCATION_SCHEMA),
        "servicerequest": spark.createDataFrame(
            [(2, "AG1", 5, 7, dt.datetime(2020, 1, 1, 9, 0), None, "Open", "PHONE", None, None)], REQUEST_SCHEMA
        ),
        "load_progress": spark.createDataFrame([(1, "", 0, 0)], PROGRESS_SCHEMA),
    }
    return Tables(spark, frames=frames)


def _staging(spark, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def _model(spark, store):
    return {name: store.table(name) for name in ("agency", "problemcategory", "incident_location", "servicerequest")}


def _natural(model):
    cats = {(r["problem"], r["problem_detail"]) for r in model["problemcategory"].collect()}
    locs = {tuple(r)[1:] for r in model["incident_location"].collect()}
    loc_by_id = {r["location_id"]: tuple(r)[1:] for r in model["incident_location"].collect()}
    cat_by_id = {r["category_id"]: (r["problem"], r["problem_detail"]) for r in model["problemcategory"].collect()}
    facts = {
        (r["request_id"], r["status"], cat_by_id[r["category_id"]], loc_by_id[r["location_id"]])
        for r in model["servicerequest"].collect()
    }
    agencies = {tuple(r) for r in model["agency"].collect()}
    return agencies, cats, locs, facts


def test_parsing_staged_text_is_not_left_to_the_interpreter(spark):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    typed = typed_with_source(_staging(spark, [staging_row("1")]))
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
    assert typed.count() == 1
