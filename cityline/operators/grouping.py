"""Grouping text keys that compare ignoring case, accents and trailing spaces.

Aggregating on a collated key plans as a sort-based aggregate, so the jobs first
reduce on plain values or numeric IDs (a hash aggregate with map-side partial
aggregation, which also absorbs hot keys) and only then fold the few remaining
spellings together with :func:`fold_groups`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import folded


def fold_groups(
    df: DataFrame,
    text_keys: Sequence[str],
    aggs: Sequence[Column],
    exact_keys: Sequence[str] = (),
    tuple_min: bool = False,
) -> DataFrame:
    """Group ``df`` by folded ``text_keys`` (plus ``exact_keys`` compared as they are).

    Each text key is shown by the byte-wise smallest spelling found in its group.
    With ``tuple_min`` the smallest spelling is taken over the whole tuple, column
    by column in order (how natural keys such as (problem, detail) are shown).
    ``aggs`` must be re-aggregations (sum of counts, min, max) of ``df``'s columns.
    """
    keys = [folded(k).alias(f"__fold_{i}") for i, k in enumerate(text_keys)]
    if tuple_min and len(text_keys) > 1:
        shown = [F.min(F.struct(*[F.col(k) for k in text_keys])).alias("__shown")]
    else:
        shown = [F.min(k).alias(k) for k in text_keys]
    grouped = df.groupBy(*[F.col(k) for k in exact_keys], *keys).agg(*shown, *aggs)
    if tuple_min and len(text_keys) > 1:
        for k in text_keys:
            grouped = grouped.withColumn(k, F.col(f"__shown.{k}"))
        grouped = grouped.drop("__shown")
    return grouped.drop(*[f"__fold_{i}" for i in range(len(text_keys))])
