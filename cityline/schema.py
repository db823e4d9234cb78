"""Names and shapes of the staging extract, the typed batch and the four-table model."""

from __future__ import annotations

from pyspark.sql import types as T

# Staging columns, in source order, and the source header names they come from.
STAGING_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "problem",
    "problem_detail",
    "location_type",
    "incident_zip",
    "incident_address",
    "street_name",
    "cross_street_1",
    "cross_street_2",
    "address_type",
    "city",
    "facility_type",
    "status",
    "due_date",
    "resolution_description",
    "resolution_updated_date",
    "community_board",
    "borough",
    "x_coordinate",
    "y_coordinate",
    "open_data_channel_type",
    "park_borough",
    "bbl",
    "latitude",
    "longitude",
    "location_point",
)

# The header line every delivered CSV file must start with: the 30 source column
# names, in the same order as STAGING_COLUMNS.
SOURCE_HEADER = (
    "Unique Key",
    "Created Date",
    "Closed Date",
    "Agency",
    "Agency Name",
    "Problem (formerly Complaint Type)",
    "Problem Detail (formerly Descriptor)",
    "Location Type",
    "Incident Zip",
    "Incident Address",
    "Street Name",
    "Cross Street 1",
    "Cross Street 2",
    "Address Type",
    "City",
    "Facility Type",
    "Status",
    "Due Date",
    "Resolution Description",
    "Resolution Action Updated Date",
    "Community Board",
    "Borough",
    "X Coordinate (State Plane)",
    "Y Coordinate (State Plane)",
    "Open Data Channel Type",
    "Park Borough",
    "BBL",
    "Latitude",
    "Longitude",
    "Location",
)

STAGING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STAGING_COLUMNS])

# Physical lines of delivered files.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

COORD = T.DecimalType(12, 9)

TYPED_COLUMNS = (
    "SourceKey",
    "RequestID",
    "AgencyCode",
    "AgencyName",
    "Problem",
    "ProblemDetail",
    "IncidentAddress",
    "City",
    "Borough",
    "IncidentZip",
    "Latitude",
    "Longitude",
    "CreatedDate",
    "ClosedDate",
    "Status",
    "SubmissionChannel",
    "LocationType",
    "ResolutionDescription",
)

LOCATION_KEY = ("IncidentAddress", "City", "Borough", "IncidentZip", "Latitude", "Longitude")
CATEGORY_KEY = ("Problem", "ProblemDetail")

# Stored model tables (snake_case, as the stored files name them).
AGENCY_SCHEMA = T.StructType(
    [T.StructField("agency_code", T.StringType()), T.StructField("agency_name", T.StringType())]
)
CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("problem", T.StringType()),
        T.StructField("problem_detail", T.StringType()),
    ]
)
LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("incident_address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("incident_zip", T.StringType()),
        T.StructField("latitude", COORD),
        T.StructField("longitude", COORD),
    ]
)
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("agency_code", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("closed_date", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("submission_channel", T.StringType()),
        T.StructField("location_type", T.StringType()),
        T.StructField("resolution_description", T.StringType()),
    ]
)
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("last_source_key", T.StringType()),
        T.StructField("source_rows_processed", T.LongType()),
        T.StructField("requests_inserted", T.LongType()),
    ]
)


# Character limits of the model's text columns (ResolutionDescription is in bytes).
LENGTH_LIMITS = (
    ("SourceKey", 32),
    ("AgencyCode", 20),
    ("AgencyName", 255),
    ("Problem", 255),
    ("ProblemDetail", 255),
    ("IncidentAddress", 255),
    ("City", 100),
    ("Borough", 100),
    ("IncidentZip", 20),
    ("Status", 100),
    ("SubmissionChannel", 100),
    ("LocationType", 255),
)
RESOLUTION_BYTE_LIMIT = 65535
