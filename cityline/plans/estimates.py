"""Estimates for very large tables: distinct locations per borough and closure-time quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import folded, valid_closure, whole_minutes
from ..operators.grouping import fold_groups
from ..sources.catalog import as_tables

UNKNOWN = "Unknown"


def approx_distinct_locations_by_borough(spark: SparkSession, tables) -> DataFrame:
    """Requests and distinct locations generating them, per borough group.

    The fact is first reduced to one row per location_id (the shuffle the join
    needs anyway), so each location appears once per borough and the distinct
    count is an exact count of those rows; no sketch error is added.
    """
    t = as_tables(spark, tables)
    per_location = t.servicerequest.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    loc = t.incident_location.select("location_id", F.coalesce("borough", F.lit(UNKNOWN)).alias("Borough"))
    joined = per_location.join(loc, "location_id", "inner")
    per_spelling = joined.groupBy("Borough").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("locations"))
    out = fold_groups(per_spelling, ["Borough"], [F.sum("n").alias("TotalRequests"), F.sum("locations").alias("locations")])
    return out.select(
        "Borough", F.col("TotalRequests").cast("bigint"), F.col("locations").cast("double").alias("ApproxDistinctLocations")
    ).orderBy(F.desc("TotalRequests"))


def approx_resolution_quantiles_by_agency(spark: SparkSession, tables, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile whole minutes to close per agency code group, over valid closures.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most
    1/accuracy of the group size) and merges partial summaries across tasks.
    """
    sr = as_tables(spark, tables).servicerequest
    closed = sr.where(valid_closure("created_date", "closed_date")).select(
        "agency_code", whole_minutes("created_date", "closed_date").alias("minutes")
    )
    grouped = closed.groupBy(folded("agency_code").alias("__code")).agg(
        F.min("agency_code").alias("AgencyCode"),
        F.count(F.lit(1)).alias("ClosedRequests"),
        F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("q"),
    )
    return grouped.select(
        "AgencyCode",
        "ClosedRequests",
        F.col("q")[0].cast("bigint").alias("MedianMinutes"),
        F.col("q")[1].cast("bigint").alias("P90Minutes"),
    ).orderBy("AgencyCode")


def _f(x: str) -> str:
    return f"strip_accents(lower(rtrim({x}, ' ')))"


APPROX_DISTINCT_LOCATIONS_BY_BOROUGH_SQL = f"""
SELECT MIN(COALESCE(l.borough, 'Unknown')) AS Borough, COUNT(*)::BIGINT AS TotalRequests,
       COUNT(DISTINCT s.location_id)::DOUBLE AS ApproxDistinctLocations
FROM servicerequest s JOIN incident_location l ON s.location_id = l.location_id
GROUP BY {_f("COALESCE(l.borough, 'Unknown')")}
"""

# Exact nearest-rank quantiles: the estimate must fall within 1% of n positions of these.
APPROX_RESOLUTION_QUANTILES_BY_AGENCY_SQL = f"""
WITH c AS (SELECT {_f('agency_code')} AS k, agency_code, date_sub('minute', created_date, closed_date) AS m
           FROM servicerequest WHERE closed_date IS NOT NULL AND closed_date >= created_date)
SELECT MIN(agency_code) AS AgencyCode, COUNT(*)::BIGINT AS ClosedRequests,
       quantile_disc(m, 0.5)::BIGINT AS MedianMinutes, quantile_disc(m, 0.9)::BIGINT AS P90Minutes
FROM c GROUP BY k
"""
