"""Bringing stored requests up to date with later staged and delivered versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import is_blank
from ..session import write_and_read
from ..sources.catalog import as_tables
from ..sources.delivered import classify_records, staged_fields
from .batch import typed_with_source

CHANGING = ("Status", "ClosedDate", "ResolutionDescription")
_STORED = {
    "RequestID": "request_id",
    "AgencyCode": "agency_code",
    "CategoryID": "category_id",
    "LocationID": "location_id",
    "CreatedDate": "created_date",
    "ClosedDate": "closed_date",
    "Status": "status",
    "SubmissionChannel": "submission_channel",
    "LocationType": "location_type",
    "ResolutionDescription": "resolution_description",
}


def _versions(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``RequestID`` and ``version`` of typed records whose key is a number and whose closed date, if any, is a date."""
    typed = typed_with_source(records, carry=carry)
    usable = typed.where(F.col("RequestID").isNotNull() & (is_blank("src_ClosedDate") | F.col("ClosedDate").isNotNull()))
    return usable.select("RequestID", F.struct(*CHANGING).alias("version"), *carry)


def latest_versions(staging: DataFrame, lines: DataFrame) -> DataFrame:
    """``RequestID`` and the ``version`` that counts, at most one for each request.

    The last delivered version wins: latest arrival, then file name, then line. A request that was never delivered
    takes its staged version, if all its staged rows agree on it.
    """
    order = ("arrived_at", "source_file", "source_line")
    delivered = _versions(staged_fields(classify_records(lines)), order)
    delivered = delivered.groupBy("RequestID").agg(F.max_by("version", F.struct(*order)).alias("delivered"))
    staged = _versions(staging).groupBy("RequestID").agg(F.min("version").alias("staged"), F.max("version").alias("other"))
    both = staged.join(delivered, "RequestID", "full")
    agreed = F.when(F.col("staged") == F.col("other"), F.col("staged"))
    return both.select("RequestID", F.coalesce("delivered", agreed).alias("version")).where("version is not null")


def apply_request_updates(spark: SparkSession, tables) -> DataFrame:
    """The request table, written anew with the status, closed date and resolution of each request's latest version.

    Repeated rows stay, requests that are not stored are not added, and a second run changes nothing.
    """
    t = as_tables(spark, tables)
    stored = t.servicerequest.select(*[F.col(c).alias(name) for name, c in _STORED.items()])
    wanted = stored.select("RequestID").distinct()
    versions = latest_versions(t.request_extract, t.extract_lines).join(wanted, "RequestID", "left_semi")
    joined = stored.join(versions, "RequestID", "left")
    updated = {c: F.when(F.col("version").isNotNull(), F.col(f"version.{c}")).otherwise(F.col(c)) for c in CHANGING}
    return write_and_read(joined.select(*[updated.get(c, F.col(c)).alias(c) for c in _STORED]), "servicerequest")
