"""A working subset of staging that represents every year, whatever the order of its keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import TYPED_COLUMNS
from ..session import write_and_read
from ..sources.catalog import as_tables
from .batch import type_requests

BUCKETS = 1 << 16


def _place(seed: int) -> F.Column:
    """Where a request stands in the order of drawing."""
    drawn = F.xxhash64(F.lit(seed), F.col("RequestID"))
    return F.struct(F.pmod(drawn, F.lit(BUCKETS)).alias("bucket"), drawn.alias("drawn"), F.col("RequestID").alias("RequestID"))


def last_drawn(requests: DataFrame, fraction: float, seed: int) -> DataFrame:
    """``year`` and ``last``, the place of the last request drawn from it, for years that give any.

    ``requests`` has one row per RequestID, of which only that and ``CreatedDate`` are read. Requests are counted
    per range of hashes first, so that only the range in which a year's draw ends is ranked.
    """
    rows = requests.select(F.year("CreatedDate").alias("year"), _place(seed).alias("last"))
    year = Window.partitionBy("year")  # at most BUCKETS rows for each year
    counts = rows.groupBy("year", F.col("last.bucket").alias("bucket")).agg(F.count("*").alias("n"))
    counts = counts.withColumn("wanted", F.floor(F.sum("n").over(year) * F.lit(fraction) + F.lit(0.5)))
    counts = counts.withColumn("before", F.sum("n").over(year.orderBy("bucket")) - F.col("n"))
    ends = counts.where("before < wanted AND before + n >= wanted").withColumnRenamed("year", "of")  # one row for each year
    inside = rows.join(F.broadcast(ends), (F.col("year") == F.col("of")) & (F.col("last.bucket") == F.col("bucket")))
    ranked = inside.withColumn("place", F.row_number().over(year.orderBy("last")))
    return ranked.where("place = wanted - before").select("year", "last")


def draw_by_year(requests: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Draw ``fraction`` of each year's requests, rounded half up, by a seeded hash of ``RequestID``.

    ``requests`` has one row per RequestID. The smallest hashes of a year are drawn.
    """
    drawn = requests.join(F.broadcast(last_drawn(requests, fraction, seed)), F.year("CreatedDate") == F.col("year"))
    return drawn.where(_place(seed) <= F.col("last")).select(requests.columns)


def representative_subset(spark: SparkSession, tables, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """A fifth of each year's staged requests, each request in the version created earliest.

    The draw is settled on keys and dates alone; whole rows are shuffled only if they can belong to it.
    """
    typed = type_requests(as_tables(spark, tables).request_extract).where("RequestID IS NOT NULL AND CreatedDate IS NOT NULL")
    earliest = typed.groupBy("RequestID").agg(F.min("CreatedDate").alias("CreatedDate"))
    ends = write_and_read(last_drawn(earliest, fraction, seed), "last-drawn")  # one row for each year
    rows = typed.join(F.broadcast(ends), F.year("CreatedDate") == F.col("year"), "left")
    rows = rows.crossJoin(F.broadcast(ends.agg(F.max("last").alias("highest")))).where(_place(seed) <= F.col("highest"))
    # A version that its year does not draw still counts as the earliest, but without its values.
    version = F.when(_place(seed) <= F.col("last"), F.struct(*TYPED_COLUMNS))
    return rows.groupBy("RequestID").agg(F.min_by(version, "CreatedDate").alias("row")).where("row IS NOT NULL").select("row.*")
