"""Access to the project's tables, either as Parquet files in a folder or as given DataFrames.

Every job takes ``(spark, tables)`` where ``tables`` is a folder holding
``<name>.parquet`` for each table, or a :class:`Tables` built from DataFrames
(tests use that to run a job on small hand-made rows).
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "request_extract",
    "extract_lines",
    "source_lines",
    "agency",
    "problemcategory",
    "incident_location",
    "servicerequest",
    "load_progress",
)


class Tables:
    """Lazily read project tables from a folder, with optional in-memory overrides."""

    def __init__(self, spark: SparkSession, root: str | None = None, frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} was not given and no folder is set")
        return os.path.join(self.root, f"{name}.parquet")

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)

    @property
    def request_extract(self) -> DataFrame:
        return self.get("request_extract")

    @property
    def extract_lines(self) -> DataFrame:
        return self.get("extract_lines")

    @property
    def agency(self) -> DataFrame:
        return self.get("agency")

    @property
    def problemcategory(self) -> DataFrame:
        return self.get("problemcategory")

    @property
    def incident_location(self) -> DataFrame:
        return self.get("incident_location")

    @property
    def servicerequest(self) -> DataFrame:
        return self.get("servicerequest")

    @property
    def load_progress(self) -> DataFrame:
        return self.get("load_progress")


def as_tables(spark: SparkSession, tables: "str | Tables") -> Tables:
    """Accept a folder path or a ready :class:`Tables`."""
    if isinstance(tables, Tables):
        return tables
    return Tables(spark, str(tables))
