"""Rankings over already-grouped rows.

The inputs are one row per (partition, item) after aggregation, so each window
partition holds one borough's (or one year and borough's) problems, never
request rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def peer_count_rank(df: DataFrame, partition_by: Sequence[str | Column], value: str, out: str) -> DataFrame:
    """Rank = number of rows in the partition whose value is at least this row's.

    Totals 9, 7, 5, 5, 1 give 1, 2, 4, 4, 5: a range frame counts every peer
    with an equal value, unlike ``rank`` (1, 2, 3, 3, 5).
    """
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(F.desc(value))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(out, F.count(F.lit(1)).over(w))


def dense_rank_within(df: DataFrame, partition_by: Sequence[str | Column], value: str, out: str) -> DataFrame:
    """Dense rank by value descending within each partition (9, 7, 5, 5, 1 give 1, 2, 3, 3, 4)."""
    w = Window.partitionBy(*partition_by).orderBy(F.desc(value))
    return df.withColumn(out, F.dense_rank().over(w).cast("int"))
