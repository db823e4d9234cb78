"""The dashboard table adds up to the single reports and shows one spelling for each text."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cityline.plans import analytics
from cityline.plans.dashboard import dashboard_facts
from cityline.sources.catalog import Tables

from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sums_equal_the_single_reports(spark, scale):
    folder = data_dir(scale)
    facts = dashboard_facts(spark, folder)
    for key, report in (("Borough", analytics.requests_by_borough), ("SubmissionChannel", analytics.channel_share)):
        summed = facts.groupBy(key).agg(F.sum("TotalRequests")).collect()
        assert sorted(map(tuple, summed)) == sorted(tuple(row)[:2] for row in report(spark, folder).collect())
    assert facts.where("TotalRequests <> MissingClosedDate + ClosedBeforeCreated + ClosedRequests").isEmpty()


def test_one_spelling_in_all_months(spark):
    requests = spark.sql(
        """SELECT * FROM VALUES
        (1L, 'A', 1L, 1L, timestamp_ntz'2024-01-05 10:00:00', timestamp_ntz'2024-01-05 11:01:59', 'PHONE'),
        (2L, 'a', 2L, 2L, timestamp_ntz'2024-02-05 10:00:00', timestamp_ntz'2024-02-05 09:00:00', ' phone '),
        (3L, 'a', 9L, NULL, timestamp_ntz'2024-02-06 10:00:00', NULL, ' ')
        AS t(request_id, agency_code, category_id, location_id, created_date, closed_date, submission_channel)"""
    )
    tables = Tables(
        spark,
        frames={
            "servicerequest": requests,
            "incident_location": spark.createDataFrame([(1, "Bronx"), (2, "BRONX")], "location_id long, borough string"),
            "problemcategory": spark.createDataFrame([(1, "Cafe"), (2, "Café")], "category_id long, problem string"),
        },
    )
    assert sorted(map(tuple, dashboard_facts(spark, tables).collect())) == [
        (date(2024, 1, 1), "A", "BRONX", "Cafe", "PHONE", 1, 0, 0, 1, 61, 61),
        (date(2024, 2, 1), "A", "BRONX", "Cafe", "PHONE", 1, 0, 1, 0, 0, None),
        (date(2024, 2, 1), "A", "Unknown", "Unknown", "Unknown", 1, 1, 0, 0, 0, None),
    ]
