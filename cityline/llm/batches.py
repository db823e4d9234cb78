"""Batches of whole texts, small enough for the memory of a Python worker."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import SparkSession

ROWS = 1000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def send_few_rows(spark: SparkSession) -> None:
    """Have the session hand Python workers at most ``ROWS`` rows at a time from now on; Spark's own 10,000 may be long texts."""
    if not 0 < int(spark.conf.get(_SETTING)) <= ROWS:
        spark.conf.set(_SETTING, ROWS)


def gathered(batches: Iterator[pd.DataFrame], size: int = 12_000_000) -> Iterator[pd.DataFrame]:
    """The same rows, joined into frames of about ``size`` characters of ``text``."""
    held: list[pd.DataFrame] = []
    length = 0
    for rows in batches:
        held.append(rows)
        length += int(rows["text"].str.len().sum())
        if length >= size:
            yield pd.concat(held)
            held, length = [], 0
    if held:
        yield pd.concat(held)
