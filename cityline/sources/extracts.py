"""The source's own CSV extracts, staged by column name whatever the order of their columns.

A file's first record is its header. Header names match the staging columns ignoring letter
case and outer spaces. A file whose header lacks a needed column, or holds one twice, is
rejected whole; in other files every record must have as many fields as the header. Columns
that the load does not need are carried along with their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import trim_spaces
from ..schema import SOURCE_HEADER, STAGING_COLUMNS
from .delivered import CSV_OPTIONS, assemble_records, field_count

NEEDED_COLUMNS = (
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
    "city",
    "status",
    "resolution_description",
    "borough",
    "open_data_channel_type",
    "latitude",
    "longitude",
)
_HEADER_NAMES = {column: name.lower() for column, name in zip(STAGING_COLUMNS, SOURCE_HEADER, strict=True) if column in NEEDED_COLUMNS}


def _fields(record: str, width: int) -> Column:
    """The record's fields as an array of ``width`` texts; an empty or absent field is ''."""
    schema = ", ".join(f"f{i} string" for i in range(width))
    parsed = F.from_csv(F.col(record), schema, CSV_OPTIONS | {"maxColumns": str(width + 1)})
    return F.transform(F.array(*(parsed[f"f{i}"] for i in range(width))), lambda field: F.coalesce(field, F.lit("")))


def _times(name: str) -> Column:
    """How often a header holds a column."""
    return F.size(F.filter("folded", lambda held: held == name))


def read_headers(records: DataFrame) -> DataFrame:
    """One row per file: its header ``names``, their number, the needed columns ``missing``, and whether the file is ``usable``."""
    first = records.where("source_line = 1").select("file_name", "record", field_count(F.col("record")).alias("columns"))
    width = first.agg(F.max("columns")).first()[0] or 1
    named = first.withColumn("names", F.transform(F.slice(_fields("record", width), 1, F.col("columns")), lambda name: F.btrim(name, F.lit(" "))))
    named = named.withColumn("folded", F.transform("names", F.lower))
    times = {column: _times(name) for column, name in _HEADER_NAMES.items()}
    missing = F.array_compact(F.array(*(F.when(times[column] == 0, F.lit(column)) for column in sorted(times))))
    once = F.forall(F.array(*times.values()), lambda n: n == 1)
    return named.select("file_name", "names", "folded", "columns", missing.alias("missing"), once.alias("usable"))


def read_extracts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The data records of all files with their ``field_count``, and the files' headers.

    ``lines`` has file_name, line_no (1-based) and line.
    """
    lines = lines.select("file_name", "line_no", "line", F.lit(None).cast("timestamp_ntz").alias("arrived_at"))
    records = assemble_records(lines).drop("arrived_at")
    headers = read_headers(records)
    return records.where("source_line > 1").withColumn("field_count", field_count(F.col("record"))), headers


def fits() -> Column:
    """Whether a record joined with its file's header can be staged."""
    return F.col("usable") & (F.col("field_count") == F.col("columns"))


def staged_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Staging rows of the records that fit: the needed fields, all others by name, the trimmed key, and the record's place."""
    width = headers.agg(F.max("columns")).first()[0] or 1
    rows = records.join(headers, "file_name").where(fits()).withColumn("fields", _fields("record", width))
    needed = [F.get("fields", F.array_position("folded", F.lit(name)).cast("int") - 1).alias(column) for column, name in _HEADER_NAMES.items()]
    pairs = F.zip_with("names", F.slice("fields", 1, F.col("columns")), lambda name, value: F.struct(name.alias("name"), value.alias("value")))
    others = F.filter(pairs, lambda pair: ~F.lower(pair["name"]).isin(*_HEADER_NAMES.values()))
    staged = rows.select(*needed, others.alias("other_fields"), "file_name", "source_line")
    return staged.select(
        *NEEDED_COLUMNS,
        "other_fields",
        trim_spaces("unique_key").alias("request_id_check"),
        F.col("file_name").alias("source_file"),
        "source_line",
    )
