"""Ingest of delivered CSV files into the all-text staging table.

``extract_lines`` holds the physical lines of each delivered file. These jobs
parse them (see :mod:`cityline.sources.delivered`), check every file's header,
set aside records that do not fit it, and reconcile the deliveries with what is
already staged. Writers append to a staging table exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import is_blank, trim_spaces
from ..schema import STAGING_COLUMNS
from ..session import ensure_checkpoint_dir, work_dir, write_and_read
from ..sources.catalog import Tables, as_tables
from ..sources.delivered import classify_records, rejected_units, staged_fields
from ..sources.extracts import fits, read_extracts, staged_records

STAGED_COLUMNS = (*STAGING_COLUMNS, "request_id_check")


def _classified(t: Tables) -> DataFrame:
    return classify_records(t.extract_lines)


def parsed_staging_rows(lines: DataFrame) -> DataFrame:
    """Staging rows from delivered lines: 30 fields, the trimmed key, source file and line."""
    return staged_fields(classify_records(lines)).drop("arrived_at")


def stage_extract_files(spark: SparkSession, tables) -> DataFrame:
    """Delivered files as a written staging table with a trimmed key; bad headers and misfits are kept apart.

    Raises if staged and rejected records do not add up to the records read.
    """
    folder = work_dir(spark, "staging")
    counts = write_staging(spark, as_tables(spark, tables).extract_lines, f"{folder}/staging", f"{folder}/rejects").first()
    if counts["SourceRecords"] != counts["StagedRows"] + counts["RejectedRecords"]:
        raise RuntimeError(f"records went missing while staging: {counts.asDict()}")
    return spark.read.parquet(f"{folder}/staging")


def import_rejects(spark: SparkSession, tables) -> DataFrame:
    """Delivered records that do not fit the header, and files whose header is wrong."""
    return rejected_units(_classified(as_tables(spark, tables)))


def missing_from_staging(records: DataFrame, staging: DataFrame) -> DataFrame:
    """Distinct delivered records whose non-blank trimmed key matches no staged trimmed key."""
    distinct = records.select(*STAGING_COLUMNS).distinct()
    keyed = distinct.withColumn("request_id_check", trim_spaces("unique_key")).where(~is_blank("unique_key"))
    staged_keys = staging.select(trim_spaces("unique_key").alias("request_id_check")).distinct()
    return keyed.join(staged_keys, "request_id_check", "left_anti").select(*STAGED_COLUMNS)


def reconcile_staging(spark: SparkSession, tables) -> DataFrame:
    """Append delivered records whose key is not yet staged, each distinct record once; returns what was appended.

    The staging table is only read: the additions get a folder of their own, which belongs to it from then on.
    """
    t = as_tables(spark, tables)
    missing = missing_from_staging(parsed_staging_rows(t.extract_lines), t.request_extract)
    return write_and_read(missing, "request_extract_additions")


def delivery_summary(spark: SparkSession, tables) -> DataFrame:
    """Per delivered file: records read, records rejected, new and already staged keys."""
    t = as_tables(spark, tables)
    classified = _classified(t)
    files = t.extract_lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    good = staged_fields(classified)
    staged_keys = t.request_extract.select(trim_spaces("unique_key").alias("k"), F.lit(True).alias("staged")).distinct()
    keys = good.select(F.col("source_file").alias("file_name"), F.col("request_id_check").alias("k")).distinct()
    keys = keys.join(staged_keys, "k", "left")
    key_counts = keys.groupBy("file_name").agg(
        F.count(F.when(F.col("staged").isNull() & (F.col("k") != F.lit("")), F.lit(1))).alias("NewKeys"),
        F.count(F.when(F.col("staged"), F.lit(1))).alias("StagedKeys"),
    )
    records = good.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("Records"))
    rejects = rejected_units(classified).groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("Rejects")
    )
    out = files.join(records, "file_name", "left").join(rejects, "file_name", "left").join(key_counts, "file_name", "left")
    return out.select(
        "file_name",
        "arrived_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("Records", "Rejects", "NewKeys", "StagedKeys")],
    ).orderBy("file_name")


def source_import_report(spark: SparkSession, tables) -> DataFrame:
    """Per source file: needed columns its header lacks, and records staged, too short or too long."""
    records, headers = read_extracts(as_tables(spark, tables).get("source_lines"))
    counts = {
        "SourceRecords": F.col("field_count").isNotNull(),
        "TooFewFields": F.col("field_count") < F.col("columns"),
        "TooManyFields": F.col("field_count") > F.col("columns"),
        "StagedRecords": fits(),
    }
    joined = headers.join(records, "file_name", "left")
    return joined.groupBy("file_name").agg(
        F.first("columns").alias("ColumnCount"),
        F.first("missing").alias("MissingColumns"),
        *(F.count_if(F.coalesce(test, F.lit(False))).alias(name) for name, test in counts.items()),
    )


# --------------------------------------------------------------------------- writers


def write_source_staging(lines: DataFrame, folder: str) -> DataFrame:
    """Stage source files by column name under the new folder ``folder``; returns the staging table.

    ``staging`` gets the rows and ``rejects`` the records that do not fit, with their file, line and
    field count. Raises if the two do not add up to the records read.
    """
    spark = lines.sparkSession
    records, headers = read_extracts(lines)
    records.write.parquet(f"{folder}/records")
    headers.write.parquet(f"{folder}/headers")
    records, headers = spark.read.parquet(f"{folder}/records"), spark.read.parquet(f"{folder}/headers")
    staged_records(records, headers).write.parquet(f"{folder}/staging")
    misfits = records.join(headers, "file_name", "left").where(~F.coalesce(fits(), F.lit(False)))
    misfits.select(F.col("file_name").alias("source_file"), "source_line", "field_count", "record").write.parquet(f"{folder}/rejects")
    staging = spark.read.parquet(f"{folder}/staging")
    read, kept, apart = records.count(), staging.count(), spark.read.parquet(f"{folder}/rejects").count()
    if read != kept + apart:
        raise RuntimeError(f"{read} records were read, but {kept} staged and {apart} set apart")
    return staging


def stage_source_extract(spark: SparkSession, tables) -> DataFrame:
    """The source's own files as staging rows, by column name, with all further fields."""
    return write_source_staging(as_tables(spark, tables).get("source_lines"), work_dir(spark, "source-staging"))


def write_staging(spark: SparkSession, lines: DataFrame, staging_path: str, rejects_path: str) -> DataFrame:
    """Parse delivered lines, write staging rows and rejects apart, and report the counts.

    Returns one row: SourceRecords (data records of files with a good header), StagedRows (rows in the
    written staging table), RejectedUnits (rows in the reject table) and RejectedRecords (those of them
    that are records, not whole files).
    """
    ensure_checkpoint_dir(spark)
    classified = classify_records(lines).checkpoint(eager=True)
    staged_fields(classified).drop("arrived_at").write.parquet(staging_path)
    rejected_units(classified).write.parquet(rejects_path)
    source = classified.where(F.col("file_ok") & ~F.col("is_header")).agg(F.count(F.lit(1)).alias("SourceRecords"))
    staged = spark.read.parquet(staging_path).agg(F.count(F.lit(1)).alias("StagedRows"))
    rejected = spark.read.parquet(rejects_path).agg(
        F.count(F.lit(1)).alias("RejectedUnits"), F.count_if(F.col("Reason") == "field_count").alias("RejectedRecords")
    )
    return source.crossJoin(staged).crossJoin(rejected)


def append_missing_records(spark: SparkSession, lines: DataFrame, staging_path: str) -> DataFrame:
    """Append delivered records not yet staged to the staging table at ``staging_path``.

    Safe to rerun: the second run finds every key staged and appends nothing.
    Returns StagedBefore, Appended and StagedAfter.
    """
    ensure_checkpoint_dir(spark)
    staging = spark.read.parquet(staging_path)
    before = staging.count()
    missing = missing_from_staging(parsed_staging_rows(lines), staging).select(*STAGING_COLUMNS)
    # Materialize before writing: the anti-join reads the table the append changes.
    missing = missing.checkpoint(eager=True)
    appended = missing.count()
    if appended:
        missing.write.mode("append").parquet(staging_path)
    after = spark.read.parquet(staging_path).count()
    return spark.createDataFrame(
        [(before, appended, after)], "StagedBefore bigint, Appended bigint, StagedAfter bigint"
    )


def write_key_ordered_staging(staging: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write staging range-partitioned and sorted by its trimmed key, which is stored as ``RequestID_Check``.

    Batches select key ranges, so Parquet's smallest and largest keys let each batch skip the row groups outside its range.
    """
    spark = staging.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = staging.withColumn("RequestID_Check", trim_spaces("unique_key"))
    keyed.repartitionByRange(n, "RequestID_Check").sortWithinPartitions("RequestID_Check").write.parquet(path)
