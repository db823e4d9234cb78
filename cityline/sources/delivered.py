"""Delivered CSV files, from physical lines to records and fields.

A delivered file is a header line plus records; a quoted field may hold commas,
doubled quotes and newlines, so one record can span several physical lines.
A quote opens a field only where the field starts; anywhere else outside quotes it
is plain text. Whether a line starts a new record is computed in two levels (per
block of lines, then within the block), so a very long file is never pulled into a
single task.

Fields are split by Spark's own CSV parser (``from_csv``) with a fixed all-text
schema; the field count, which that parser cannot report, comes from counting
the commas left after removing quoted sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import SOURCE_HEADER, STAGING_COLUMNS

EXPECTED_FIELDS = len(STAGING_COLUMNS)
# Lines per block of the two-level prefix scan.
DEFAULT_BLOCK_LINES = 1 << 16
# A quoted field where a field may start: opening quote, text with doubled quotes, closing quote.
QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"'
# What is left of one that does not close.
OPEN_QUOTE = r'(?:^|,)"'
# Field-splitting options: RFC 4180 quoting, nothing trimmed, no comment lines.
CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000", "mode": "PERMISSIVE"}
_FIELD_SCHEMA = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(EXPECTED_FIELDS)])


def _ends_quoted(text: Column) -> Column:
    """Whether text that begins at a field's start ends inside a quoted field. Other quotes are plain text."""
    return F.regexp_replace(text, QUOTED_FIELD, "$1").rlike(OPEN_QUOTE).cast("int")


def _with_carry(df: DataFrame, partition: list[str], order: str) -> DataFrame:
    """Add in0 and in1: whether a row begins inside quotes if its partition begins outside or inside.

    ``end0`` and ``end1`` say how a row ends in either case. A row either fixes the state (both
    equal), keeps it or swaps it, so the last fixing row and the swaps after it tell the state.
    """
    before = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    swaps = F.coalesce(F.sum(F.when(F.col("end0") > F.col("end1"), 1).otherwise(0)).over(before), F.lit(0))
    fixes = F.when(F.col("end0") == F.col("end1"), F.struct(order, F.col("end0").alias("state"), F.col("swaps").alias("at")))
    out = df.withColumn("swaps", swaps).withColumn("fixed", F.max(fixes).over(before))
    return out.withColumns(
        {
            f"in{start}": F.pmod(
                F.coalesce(F.col("fixed.state"), F.lit(start)) + F.col("swaps") - F.coalesce(F.col("fixed.at"), F.lit(0)), F.lit(2)
            )
            for start in (0, 1)
        }
    ).drop("swaps", "fixed")


def assemble_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Group physical lines into CSV records.

    ``lines`` has file_name, line_no (1-based), line and arrived_at. The result has
    one row per record: file_name, source_line (where it starts), record (its lines
    joined with newlines) and arrived_at.

    Within each block of ``block_lines`` lines one window pass computes, for both
    possible states carried in from earlier blocks, where records start. A small
    per-block table then fixes the real carry and the last record start of earlier
    blocks, and is joined back once.
    """
    base = lines.select(
        "file_name",
        "line_no",
        "line",
        "arrived_at",
        _ends_quoted(F.col("line")).alias("end0"),
        _ends_quoted(F.concat(F.lit('"'), F.col("line"))).alias("end1"),
        F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("bigint").alias("block"),
    )
    marked = _with_carry(base, ["file_name", "block"], "line_no")
    upto_here = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    starts = {i: F.when(F.col(f"in{i}") == 0, F.col("line_no")) for i in (0, 1)}
    marked = marked.withColumns({f"last{i}": F.max(starts[i]).over(upto_here) for i in (0, 1)})
    ends = {i: F.when(F.col(f"in{i}") == 0, F.col("end0")).otherwise(F.col("end1")) for i in (0, 1)}
    per_block = marked.groupBy("file_name", "block").agg(
        *(F.max_by(ends[i], "line_no").alias(f"end{i}") for i in (0, 1)),
        *(F.max(starts[i]).alias(f"b{i}") for i in (0, 1)),
    )
    # One row per block: the windows run over a file's blocks, not its lines.
    carried = _with_carry(per_block, ["file_name"], "block").withColumnRenamed("in0", "carry")
    carried = carried.withColumn("block_last", F.when(F.col("carry") == 0, F.col("b0")).otherwise(F.col("b1")))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("file_name", "block", "carry", F.max("block_last").over(earlier).alias("start_before"))
    located = marked.join(carried, ["file_name", "block"]).select(
        "file_name",
        "line_no",
        "line",
        "arrived_at",
        F.coalesce(
            F.when(F.col("carry") == 0, F.col("last0")).otherwise(F.col("last1")), F.col("start_before"), F.lit(1)
        )
        .cast("bigint")
        .alias("source_line"),
    )
    records = located.groupBy("file_name", "source_line").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"),
        F.min("arrived_at").alias("arrived_at"),
    )
    return records.select(
        "file_name",
        "source_line",
        F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("record"),
        "arrived_at",
    )


def field_count(record: Column) -> Column:
    """Number of fields: one more than the commas outside quoted sections."""
    outside = F.regexp_replace(F.regexp_replace(record, QUOTED_FIELD, "$1"), r'(^|,)"[\s\S]*$', "$1")
    return (F.lit(1) + F.length(F.regexp_replace(outside, "[^,]", ""))).cast("int")


def _parse(df: DataFrame, text: str) -> DataFrame:
    return df.withColumn("field_count", field_count(F.col(text))).withColumn(
        "fields", F.from_csv(F.col(text), _FIELD_SCHEMA.simpleString(), CSV_OPTIONS)
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Add field_count and the 30 fields (f0..f29; NULL where the record has fewer fields)."""
    return _parse(records, "record")


def header_verdicts(lines: DataFrame) -> DataFrame:
    """Per file: its first line, that line's field count, and whether it is the expected header."""
    first = lines.where(F.col("line_no") == F.lit(1)).select("file_name", F.col("line").alias("first_line"))
    parsed = _parse(first, "first_line")
    ok = F.col("field_count") == F.lit(EXPECTED_FIELDS)
    for i, name in enumerate(SOURCE_HEADER):
        ok = ok & (F.col(f"fields.f{i}") == F.lit(name))
    return parsed.select(
        "file_name", "first_line", F.col("field_count").alias("header_fields"), F.coalesce(ok, F.lit(False)).alias("file_ok")
    )


def classify_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Every record with its file's header verdict.

    Columns: file_name, source_line, record, arrived_at, field_count, fields,
    is_header (the record at line 1), file_ok, first_line and header_fields.
    """
    parsed = parse_records(assemble_records(lines, block_lines))
    # One row per delivered file.
    verdicts = header_verdicts(lines)
    return parsed.join(verdicts, "file_name", "left").select(
        "*",
        (F.col("source_line") == F.lit(1)).alias("is_header"),
    ).withColumn("file_ok", F.coalesce("file_ok", F.lit(False)))


def staged_fields(classified: DataFrame) -> DataFrame:
    """Well-formed data records as staging rows: the 30 source fields as text, never NULL."""
    good = classified.where(F.col("file_ok") & ~F.col("is_header") & (F.col("field_count") == F.lit(EXPECTED_FIELDS)))
    return good.select(
        *[F.coalesce(F.col(f"fields.f{i}"), F.lit("")).alias(c) for i, c in enumerate(STAGING_COLUMNS)],
        F.trim(F.coalesce(F.col("fields.f0"), F.lit(""))).alias("request_id_check"),
        F.col("file_name").alias("source_file"),
        "source_line",
        "arrived_at",
    )


def rejected_units(classified: DataFrame) -> DataFrame:
    """Bad-header files (one row each) and records of good files with the wrong field count."""
    bad_header = classified.where(F.col("is_header") & ~F.col("file_ok")).select(
        F.col("file_name").alias("source_file"),
        F.lit(1).cast("bigint").alias("source_line"),
        F.lit("bad_header").alias("Reason"),
        F.col("header_fields").alias("field_count"),
        F.col("first_line").alias("record"),
    )
    bad_count = classified.where(
        F.col("file_ok") & ~F.col("is_header") & (F.col("field_count") != F.lit(EXPECTED_FIELDS))
    ).select(
        F.col("file_name").alias("source_file"),
        "source_line",
        F.lit("field_count").alias("Reason"),
        "field_count",
        "record",
    )
    return bad_header.unionByName(bad_count)
