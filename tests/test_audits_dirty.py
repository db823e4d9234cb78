"""Every staging counter and constraint rule must fire on some dirty row."""

from cityline.plans import batch
from cityline.schema import STAGING_COLUMNS, STAGING_SCHEMA
from cityline.sources.catalog import Tables


def _row(**values):
    # Made-up staging record with valid defaults; keyword arguments inject faults.
    base = dict.fromkeys(STAGING_COLUMNS, "")
    base.update(
        unique_key="100", created_date="01/02/2020 10:00:00 AM", closed_date="01/03/2020 10:00:00 AM", agency="AG1",
        agency_name="Agency One", problem="Noise", latitude="40.5", longitude="-73.5", status="Closed",
    )
    base.update(values)
    return tuple(base[c] for c in STAGING_COLUMNS)


DIRTY = [
    _row(unique_key="7"),
    _row(unique_key=" 7 "),  # same trimmed key as the row above
    _row(unique_key="12x"),
    _row(unique_key="-5"),
    _row(unique_key="007"),
    _row(unique_key=""),
    _row(unique_key="1234567890123456789012345678901234"),  # longer than 32 characters
    _row(unique_key="200", agency="A" * 21, agency_name=""),
    _row(unique_key="201", problem="  ", created_date=""),
    _row(unique_key="202", created_date="02/30/2020 01:00:00 AM", closed_date="1/5/2020 1:00:00 AM"),
    _row(unique_key="203", closed_date="02/29/2021 01:00:00 AM"),
    _row(unique_key="204", latitude="90.0000001", longitude="4e1"),
    _row(unique_key="205", latitude=".5", longitude=" "),
    _row(unique_key="206", resolution_description="é😀" * 20000),  # 120,000 bytes
    _row(unique_key="207", agency="DHS", agency_name="Department of Homeless Services"),
    _row(unique_key="208", agency="dhs ", agency_name="DHS Intake"),
    _row(unique_key="209", agency=" ", latitude="", closed_date=""),
]


def _tables(spark):
    return Tables(spark, frames={"request_extract": spark.createDataFrame(DIRTY, STAGING_SCHEMA)})


def test_every_constraint_rule_fires(spark):
    got = {(r["Rule"], r["ColumnName"]): r["Violations"] for r in batch.constraint_violations(spark, _tables(spark)).collect()}
    assert len(got) == 24
    assert got[("not_null", "RequestID")] == 3
    assert got[("not_null", "CreatedDate")] == 2
    assert got[("max_length", "SourceKey")] == 1
    assert got[("max_length", "AgencyCode")] == 1
    assert got[("max_length", "ResolutionDescription")] == 1
    assert got[("conversion", "RequestID")] == 3
    assert got[("conversion", "CreatedDate")] == 1
    assert got[("conversion", "ClosedDate")] == 2
    assert got[("conversion", "Latitude")] == 1  # ".5"; 90.0000001 converts, its range is only audited
    assert got[("conversion", "Longitude")] == 1
    assert got[("duplicate_key", "RequestID")] == 3  # 7, ' 7 ' and 007 all become 7


def test_key_round_trip_violations(spark):
    got = sorted(r["SourceKey"] for r in batch.key_roundtrip_violations(spark, _tables(spark)).collect())
    assert got == ["-5", "007", "1234567890123456789012345678901234", "12x"]
