"""Structured Streaming jobs over delivered CSV files landing in a folder.

Files are read as lines, a large one by several tasks, and a micro-batch always holds
complete files and the batch parser applies unchanged inside ``foreachBatch``.
A landing folder may be flat or laid out as ``file_name=<delivered name>/``
sub-folders; the delivered name comes from that partition value when present,
else from the file's own name.

Sinks only ever add files: each micro-batch writes a fresh ``part=<epoch>-<id>``
folder, and readers remove what a replayed micro-batch wrote twice (rejects are
unique per file and line, quality counters per file, appended records are
distinct, intake keeps each key's earliest time). The model load tags its
checkpoint row with the stream epoch and skips an epoch already finished. So a
micro-batch replayed after a failure, or a stream restarted from its
checkpoint, never counts a file twice, and nothing is overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import (
    DIGITS_PATTERN,
    coordinate_exact,
    date_format_ok,
    is_blank,
    parse_wallclock,
    trim_spaces,
)
from ..plans.ingest import STAGED_COLUMNS
from ..plans.loader import LoadTarget, load_rows
from ..schema import STAGING_COLUMNS
from ..session import ensure_checkpoint_dir
from ..sources.delivered import classify_records, rejected_units, staged_fields
from ..sources.files import path_exists

_FILES_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("file_name", T.StringType())])
REJECT_SCHEMA = "source_file string, source_line bigint, Reason string, field_count int, record string"

QUALITY_CHECKS = (
    "Records",
    "Rejects",
    "NondigitIDs",
    "Missing1",
    "Missing2",
    "Missing3",
    "Missing4",
    "Missing5",
    "InvalidCreatedFormat",
    "InvalidClosedFormat",
    "MissingClosedDate",
    "InvalidLatitude",
    "MissingLatitude",
    "InvalidLongitude",
    "MissingLongitude",
)


# --------------------------------------------------------------------------- source


def _has_name_folders(spark: SparkSession, landing_dir: str) -> bool:
    """Whether the landing folder is laid out as ``file_name=<name>/`` sub-folders."""
    if not path_exists(spark, landing_dir):
        return False
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(landing_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(st.isDirectory() and st.getPath().getName().startswith("file_name=") for st in fs.listStatus(path))


def read_delivered_files(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, by_name_folders: bool | None = None
) -> DataFrame:
    """A stream of the lines of delivered files: file_name, line, split (where its part of the file starts) and arrived_at.

    A micro-batch holds whole files, each read by as many tasks as its size asks for; ``arrived_at`` is its
    modification time. ``by_name_folders`` says whether files sit in ``file_name=<name>/`` folders;
    when None it is detected from the folder as it is when the stream starts.
    """
    if by_name_folders is None:
        by_name_folders = _has_name_folders(spark, landing_dir)
    schema = _FILES_SCHEMA if by_name_folders else T.StructType([T.StructField("value", T.StringType())])
    reader = spark.readStream.format("text").option("lineSep", "\n").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    name = F.col("file_name") if by_name_folders else F.col("_metadata.file_name")
    return reader.load(landing_dir).select(
        name.alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
    )


def delivered_lines(files: DataFrame) -> DataFrame:
    """Number the lines of each file: file_name, line_no, line, arrived_at.

    Lines of one split are read in order by one task, so they are counted there; the lines of earlier
    splits of the file are then added.
    """
    within = Window.partitionBy("file_name", "split").orderBy("place")
    lines = files.withColumn("place", F.monotonically_increasing_id()).withColumn("in_split", F.row_number().over(within))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = files.groupBy("file_name", "split").agg(F.count(F.lit(1)).alias("lines"))
    splits = splits.select("file_name", "split", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return lines.join(splits, ["file_name", "split"]).select(
        "file_name", (F.col("before") + F.col("in_split")).cast("bigint").alias("line_no"), "line", "arrived_at"
    )


def run_stream(
    files: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start ``handler`` on each micro-batch of files; returns the StreamingQuery."""
    writer = files.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _part(sink_dir: str, epoch_id: int) -> str:
    """A fresh folder for one micro-batch's output under ``sink_dir``."""
    return os.path.join(sink_dir, f"part={epoch_id}-{uuid.uuid4().hex}")


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


# --------------------------------------------------------------------------- quarantine of rejects


def rejects_handler(quarantine_dir: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, epoch_id: int) -> None:
        rejects_of_batch = rejected_units(classify_records(delivered_lines(batch)))
        rejects_of_batch.write.parquet(_part(quarantine_dir, epoch_id))

    return handle


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    df = _read_or_empty(spark, quarantine_dir, REJECT_SCHEMA + ", part string")
    # A replayed micro-batch writes its files' rejects again; keep one per unit.
    return df.select("source_file", "source_line", "Reason", F.col("field_count").cast("int"), "record").dropDuplicates(
        ["source_file", "source_line"]
    )


# --------------------------------------------------------------------------- running quality counters


def _quality_per_file(batch: DataFrame) -> DataFrame:
    classified = classify_records(delivered_lines(batch))
    records = staged_fields(classified)
    key = trim_spaces("unique_key")
    created_ok = F.coalesce(date_format_ok("created_date"), F.lit(False))
    closed_blank = is_blank("closed_date")

    def flag(cond):
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")

    coords = []
    for name, col, bound in (("Latitude", "latitude", 90), ("Longitude", "longitude", 180)):
        exact = coordinate_exact(col)
        bad = ~is_blank(col) & F.coalesce(exact.isNull() | (F.abs(exact) > F.lit(bound)), F.lit(True))
        coords += [flag(bad).alias(f"Invalid{name}"), flag(is_blank(col)).alias(f"Missing{name}")]
    per_file = records.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("Records"),
        flag(~key.rlike(DIGITS_PATTERN)).alias("NondigitIDs"),
        *[
            flag(is_blank(c)).alias(f"Missing{i}")
            for i, c in enumerate(("unique_key", "agency", "agency_name", "problem", "created_date"), 1)
        ],
        flag(~created_ok).alias("InvalidCreatedFormat"),
        flag(~closed_blank & ~date_format_ok("closed_date")).alias("InvalidClosedFormat"),
        flag(closed_blank).alias("MissingClosedDate"),
        *coords,
    )
    rejects = rejected_units(classified).groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("Rejects")
    )
    files = batch.select("file_name").distinct()
    out = files.join(per_file, "file_name", "left").join(rejects, "file_name", "left")
    return out.select("file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in QUALITY_CHECKS])


def quality_handler(counters_dir: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, epoch_id: int) -> None:
        _quality_per_file(batch).write.parquet(_part(counters_dir, epoch_id))

    return handle


def read_quality(spark: SparkSession, counters_dir: str) -> DataFrame:
    schema = "file_name string, " + ", ".join(f"{c} bigint" for c in QUALITY_CHECKS) + ", part string"
    # Counters of one file are the same however often it is processed: keep one row per file.
    per_file = _read_or_empty(spark, counters_dir, schema).dropDuplicates(["file_name"])
    totals = per_file.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in QUALITY_CHECKS])
    return totals.unpivot([], list(QUALITY_CHECKS), "CheckName", "Value")


# --------------------------------------------------------------------------- continuous reconciliation


def reconcile_handler(staging: DataFrame, appended_dir: str) -> Callable[[DataFrame, int], None]:
    """Append records whose trimmed key is not in ``staging`` (the table as it was at the start)."""
    staged_keys = staging.select(trim_spaces("unique_key").alias("request_id_check")).distinct()

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        records = staged_fields(classify_records(delivered_lines(batch)))
        fresh = (
            records.select(*STAGING_COLUMNS)
            .distinct()
            .where(~is_blank("unique_key"))
            .withColumn("request_id_check", trim_spaces("unique_key"))
            .join(staged_keys, "request_id_check", "left_anti")
        )
        if path_exists(spark, appended_dir):
            # Only earlier records with a key of this micro-batch can equal one of its records.
            keys = fresh.select("request_id_check").distinct()
            earlier = spark.read.parquet(appended_dir).join(keys, "request_id_check", "left_semi")
            fresh = fresh.join(earlier.select(*STAGING_COLUMNS), list(STAGING_COLUMNS), "left_anti")
        fresh.select(*STAGED_COLUMNS).sortWithinPartitions("request_id_check").write.parquet(_part(appended_dir, epoch_id))

    return handle


def read_appended(spark: SparkSession, appended_dir: str) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in STAGED_COLUMNS) + ", part string"
    # A replayed micro-batch may append its records again; each distinct record counts once.
    return _read_or_empty(spark, appended_dir, schema).select(*STAGED_COLUMNS).distinct()


# --------------------------------------------------------------------------- monthly intake


def intake_handler(keys_dir: str) -> Callable[[DataFrame, int], None]:
    """Keep, per micro-batch, each key's earliest valid creation time."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        records = staged_fields(classify_records(delivered_lines(batch)))
        created = parse_wallclock("created_date")
        per_key = (
            records.where(~is_blank("unique_key"))
            .select(trim_spaces("unique_key").alias("k"), created.alias("created"))
            .where(F.col("created").isNotNull())
            .groupBy("k")
            .agg(F.min("created").alias("created"))
        )
        per_key.write.parquet(_part(keys_dir, epoch_id))

    return handle


def read_monthly_intake(spark: SparkSession, keys_dir: str) -> DataFrame:
    keys = _read_or_empty(spark, keys_dir, "k string, created timestamp_ntz, part string")
    first = keys.groupBy("k").agg(F.min("created").alias("created"))
    return (
        first.groupBy(F.year("created").alias("RequestYear"), F.month("created").alias("RequestMonth"))
        .agg(F.count(F.lit(1)).alias("TotalRequests"))
        .orderBy("RequestYear", "RequestMonth")
    )


# --------------------------------------------------------------------------- loading into the model


def load_handler(target: LoadTarget) -> Callable[[DataFrame, int], None]:
    """Load each micro-batch's records into the model, once per stream and epoch.

    A stream is known by the query ID in its checkpoint folder, so a restart skips what it
    has loaded and a new stream, which counts from 0 again, does not.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if target.epoch_finished(stream_id, epoch_id):
            return
        records = staged_fields(classify_records(delivered_lines(batch))).select(*STAGING_COLUMNS)
        load_rows(target, records, target.progress(), keep_last_key=True, stream=(stream_id, epoch_id))

    return handle


def stream_files_once(
    spark: SparkSession,
    landing_dir: str,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file now in the landing folder that the checkpoint has not seen, then stop."""
    files = read_delivered_files(spark, landing_dir, max_files_per_trigger)
    query = run_stream(files, handler, checkpoint_dir, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
