"""Short fingerprints of whole texts by one-permutation MinHash.

One hash function deals the five-word shingles of a text into ``BINS`` bins and keeps the
smallest hash of each. A bin that got none copies a filled one; which one, a ranking of the
other bins drawn once for each bin decides, so two texts copy alike where their shingles agree.
Of every bin only the low ``BITS`` bits are kept, as one hexadecimal digit.

The share of equal digits, less what chance makes equal, estimates the share of shingles that
two texts have in common; its standard error is at most 0.024. Equal texts have equal
fingerprints. A null text, or one without words, has an empty fingerprint: such texts are all
alike (1) and unlike any other (0). A text of fewer than five words has one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from cityline.llm.shingles import shingle_sets

BINS, BITS, WORDS = 512, 4, 5
_CHANCE = 2.0**-BITS
_SHIFT = np.uint64(64 - (BINS - 1).bit_length())
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
# For each bin, the order in which it looks for a filled one.
_RANK = np.random.default_rng(12).permuted(np.tile(np.arange(BINS, dtype=np.uint16), (BINS, 1)), axis=1)


def digits(shingles: np.ndarray) -> str:
    """The fingerprint of a text, from the sorted distinct hashes of its shingles."""
    if not shingles.size:
        return ""
    bins = (shingles >> _SHIFT).astype(np.intp)
    first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
    filled = bins[first]
    low = np.zeros(BINS, np.uint8)
    low[filled] = shingles[first] & np.uint64(2**BITS - 1)
    if filled.size < BINS:
        empty = np.ones(BINS, bool)
        empty[filled] = False
        low[empty] = low[filled[_RANK[np.ix_(empty, filled)].argmin(axis=1)]]
    return _DIGITS[low].tobytes().decode()


@F.pandas_udf(StringType())
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The fingerprint of a text column."""
    for batch in texts:
        yield pd.Series([digits(own) for own in shingle_sets(batch, WORDS)], dtype=object)


@F.pandas_udf(DoubleType())
def likeness(ours: pd.Series, others: pd.Series) -> pd.Series:
    """Estimated share of common shingles of the texts behind two fingerprint columns, 0 to 1."""
    made = (ours == others).to_numpy(float)
    both = ((ours != "") & (others != "")).to_numpy(bool)
    if both.any():
        pair = [np.frombuffer("".join(side[both]).encode(), np.uint8).reshape(-1, BINS) for side in (ours, others)]
        made[both] = np.clip(((pair[0] == pair[1]).mean(axis=1) - _CHANCE) / (1 - _CHANCE), 0, 1)
    return pd.Series(made)
