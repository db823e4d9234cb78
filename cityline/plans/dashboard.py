"""The table behind a dashboard: request and closure measures that add up over any of its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import folded, trim_spaces, valid_closure, whole_minutes
from ..session import work_dir
from ..sources.catalog import Tables, as_tables

TEXT_KEYS = ("AgencyCode", "Borough", "Problem", "SubmissionChannel")
SUMS = ("TotalRequests", "MissingClosedDate", "ClosedBeforeCreated", "ClosedRequests", "MinutesToClose")


def _measures(keys: list[str], rows: DataFrame) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in SUMS), F.max("MaxMinutesToClose").alias("MaxMinutesToClose"))


def _one_spelling(facts: DataFrame, key: str) -> DataFrame:
    """Show every text that compares equal by its byte-wise smallest spelling, the same in all rows."""
    spellings = facts.select(key).distinct().where(F.col(key).isNotNull())
    shown = spellings.groupBy(folded(key).alias("same")).agg(F.min(key).alias("shown"), F.collect_set(key).alias("spellings"))
    shown = shown.select("shown", F.explode("spellings").alias(key))
    return facts.join(shown, key, "left").withColumn(key, F.col("shown")).drop("shown")


def write_dashboard_facts(t: Tables, folder: str) -> DataFrame:
    """Write the measures per month, agency, borough, problem and channel under the new folder ``folder``; returns that table.

    Requests are counted per stored IDs first, which absorbs hot locations before any join. A request
    without a location, borough, category or channel counts under 'Unknown'.
    """
    closed = valid_closure("created_date", "closed_date")
    minutes = F.when(closed, whole_minutes("created_date", "closed_date"))
    channel = trim_spaces("submission_channel")
    rows = t.servicerequest.select(
        F.trunc("created_date", "month").alias("RequestMonth"),
        F.col("agency_code").alias("AgencyCode"),
        F.when(channel != "", channel).otherwise(F.lit("Unknown")).alias("SubmissionChannel"),
        "location_id",
        "category_id",
        F.lit(1).alias("TotalRequests"),
        F.col("closed_date").isNull().cast("int").alias("MissingClosedDate"),
        F.coalesce(F.col("closed_date") < F.col("created_date"), F.lit(False)).cast("int").alias("ClosedBeforeCreated"),
        F.coalesce(closed, F.lit(False)).cast("int").alias("ClosedRequests"),
        F.coalesce(minutes, F.lit(0)).alias("MinutesToClose"),
        minutes.alias("MaxMinutesToClose"),
    )
    counted = _measures(["RequestMonth", "AgencyCode", "SubmissionChannel", "location_id", "category_id"], rows)
    named = counted.join(t.incident_location.select("location_id", F.col("borough").alias("Borough")), "location_id", "left")
    named = named.join(t.problemcategory.select("category_id", F.col("problem").alias("Problem")), "category_id", "left")
    named = named.fillna("Unknown", ["Borough", "Problem"])
    keys = ["RequestMonth", *TEXT_KEYS]
    _measures(keys, named).write.parquet(f"{folder}/spelled")
    facts = t.spark.read.parquet(f"{folder}/spelled")
    for key in TEXT_KEYS:
        facts = _one_spelling(facts, key)
    _measures(keys, facts).write.parquet(f"{folder}/facts")
    return t.spark.read.parquet(f"{folder}/facts")


def dashboard_facts(spark: SparkSession, tables) -> DataFrame:
    """Request and closure measures per month, agency, borough, problem and channel."""
    return write_dashboard_facts(as_tables(spark, tables), work_dir(spark, "dashboard"))
