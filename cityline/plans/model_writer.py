"""Writing the four-table model with its declared keys and limits, and merging members stored twice.

Parquet enforces nothing, so :func:`write_constrained_model` tests every row before it writes it:
required values, text limits, one row for each primary key, and for requests the parents that were
just written. Rows that fail are kept beside the tables with all their reasons.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import folded
from ..schema import LENGTH_LIMITS, RESOLUTION_BYTE_LIMIT
from ..session import ensure_checkpoint_dir, work_dir, write_and_read
from ..sources.catalog import Tables, as_tables
from ..sources.files import path_exists
from .batch import CATEGORY_COLUMNS, LOCATION_COLUMNS

_LIMITS = {"".join("_" + c.lower() if c.isupper() else c for c in name).lstrip("_"): limit for name, limit in LENGTH_LIMITS}


@dataclass(frozen=True)
class Rules:
    key: str
    required: tuple[str, ...]
    folded_key: bool = False

    def key_value(self) -> Column:
        return folded(self.key) if self.folded_key else F.col(self.key)


# Parents first: requests are tested against what was written of them.
MODEL_RULES = {
    "agency": Rules("agency_code", ("agency_code", "agency_name"), folded_key=True),
    "problemcategory": Rules("category_id", ("category_id", "problem")),
    "incident_location": Rules("location_id", ("location_id",)),
    "servicerequest": Rules("request_id", ("request_id", "agency_code", "category_id", "created_date")),
}


def _reasons(rows: DataFrame, rules: Rules, parents: dict[str, DataFrame]) -> DataFrame:
    """Different rows with ``reasons``, an array that is empty for rows that keep all rules."""
    held = F.count(F.lit(1)).over(Window.partitionBy(rules.key_value()))
    tests = {"repeated key": F.col(rules.key).isNotNull() & (held > 1)}
    tests |= {f"missing {c}": F.col(c).isNull() for c in rules.required}
    tests |= {f"too long {c}": F.char_length(c) > _LIMITS[c] for c in rows.columns if c in _LIMITS}
    if "resolution_description" in rows.columns:
        tests["too long resolution_description"] = F.octet_length("resolution_description") > RESOLUTION_BYTE_LIMIT
    judged = rows.withColumn("reasons", F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()])))
    for name, written in parents.items():
        parent = MODEL_RULES[name]
        known = written.select(parent.key_value().alias("known"))  # a primary key: one row for each value
        judged = judged.join(known, parent.key_value() == F.col("known"), "left")
        lost = F.col(parent.key).isNotNull() & F.col("known").isNull()
        judged = judged.withColumn("reasons", F.when(lost, F.array_append("reasons", F.lit(f"no parent in {name}"))).otherwise(F.col("reasons")))
        judged = judged.drop("known")
    return judged


def _add(rows: DataFrame, path: str, key: Column | None = None) -> DataFrame:
    """Append the rows that the table at ``path`` does not hold yet, by key or as whole rows; returns the table."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        if key is None:
            rows = rows.exceptAll(stored)
        else:
            rows = rows.join(stored.select(key.alias("stored_key")), key == F.col("stored_key"), "left_anti")
        rows = rows.checkpoint(eager=True)  # read in full before the table changes
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def write_constrained_model(t: Tables, folder: str) -> DataFrame:
    """Write the model's tables under ``folder``, parents before requests, and rejected rows under ``folder/rejects``.

    Rows equal in every column are one row. Writing again to the same folder adds nothing.
    Returns for every table its source rows, repeats among them, and rejected and written rows.
    """
    ensure_checkpoint_dir(t.spark)
    written: dict[str, DataFrame] = {}
    report = []
    for name, rules in MODEL_RULES.items():
        source = t.get(name)
        parents = written if name == "servicerequest" else {}
        judged = _reasons(source.distinct(), rules, parents).checkpoint(eager=True)
        good = judged.where(F.size("reasons") == 0).drop("reasons")
        written[name] = _add(good, os.path.join(folder, f"{name}.parquet"), rules.key_value())
        rejects = _add(judged.where(F.size("reasons") > 0), os.path.join(folder, "rejects", f"{name}.parquet"))
        counts = [frame.agg(F.count(F.lit(1)).alias(c)) for c, frame in (("source", source), ("different", judged), ("rejected", rejects), ("written", written[name]))]
        wide = reduce(DataFrame.crossJoin, counts)
        report.append(
            wide.select(
                F.lit(name).alias("TableName"),
                F.col("source").alias("SourceRows"),
                (F.col("source") - F.col("different")).alias("RepeatedRows"),
                F.col("rejected").alias("RejectedRows"),
                F.col("written").alias("WrittenRows"),
            )
        )
    return reduce(DataFrame.unionByName, report)


def write_model(spark: SparkSession, tables) -> DataFrame:
    """The stored model written anew with its keys and limits; one row of counts for each table."""
    return write_constrained_model(as_tables(spark, tables), work_dir(spark, "model"))


# --------------------------------------------------------------------------- members stored twice


def merged_ids(members: DataFrame, id_col: str, columns: dict[str, str]) -> DataFrame:
    """``RemovedID`` and ``KeptID`` for members whose natural key another one with a smaller ID holds too."""
    same = [F.col(c) if c in ("latitude", "longitude") else folded(c) for c in columns.values()]
    kept = F.min(id_col).over(Window.partitionBy(*same))
    return members.select(F.col(id_col).alias("RemovedID"), kept.alias("KeptID")).where("RemovedID <> KeptID")


def merge_members(t: Tables, folder: str) -> DataFrame:
    """Write the model under ``folder`` with one member for each natural key; returns each removed ID with the one kept.

    Requests of a removed member take the kept ID; references without a parent stay as they are.
    Raises if requests were lost, or lost their parent.
    """
    requests, removed = t.servicerequest, []
    dimensions = (("problemcategory", "category_id", CATEGORY_COLUMNS), ("incident_location", "location_id", LOCATION_COLUMNS))
    orphans = {}
    for name, id_col, columns in dimensions:
        members = t.get(name)
        moves = write_and_read(merged_ids(members, id_col, columns), f"{name}-merged")
        members.join(moves, members[id_col] == moves["RemovedID"], "left_anti").write.parquet(os.path.join(folder, f"{name}.parquet"))
        moved = t.servicerequest.groupBy(id_col).agg(F.count(F.lit(1)).alias("RequestsMoved"))
        counted = moves.join(moved, moves["RemovedID"] == moved[id_col], "left")
        removed.append(counted.select(F.lit(name).alias("TableName"), "RemovedID", "KeptID", F.coalesce("RequestsMoved", F.lit(0)).cast("bigint").alias("RequestsMoved")))
        orphans[name] = _orphans(t.servicerequest, members, id_col)
        requests = requests.join(moves, F.col(id_col) == F.col("RemovedID"), "left")
        requests = requests.withColumn(id_col, F.coalesce("KeptID", id_col)).drop("RemovedID", "KeptID")
    requests.write.parquet(os.path.join(folder, "servicerequest.parquet"))
    merged = Tables(t.spark, folder)
    if merged.servicerequest.count() != t.servicerequest.count():
        raise RuntimeError("requests were lost or repeated while members were merged")
    for name, id_col, _ in dimensions:
        if _orphans(merged.servicerequest, merged.get(name), id_col) != orphans[name]:
            raise RuntimeError(f"requests lost their parent in {name}")
    return write_and_read(reduce(DataFrame.unionByName, removed), "merged-members")


def _orphans(requests: DataFrame, members: DataFrame, id_col: str) -> int:
    return requests.where(F.col(id_col).isNotNull()).join(members, id_col, "left_anti").count()


def merge_duplicate_members(spark: SparkSession, tables) -> DataFrame:
    """Categories and locations stored under several IDs, merged under the smallest; one row for each ID removed."""
    return merge_members(as_tables(spark, tables), work_dir(spark, "merged-model"))
