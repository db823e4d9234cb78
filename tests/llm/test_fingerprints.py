"""Fingerprints against exact shingle sets, on made-up texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cityline.llm import fingerprints


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def alike(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.fixture(scope="module")
def pairs():
    draw = np.random.default_rng(3)
    made = []
    for size in (3, 8, 40, 300, 3000):
        for kept in (0.0, 0.3, 0.8, 0.95, 1.0):
            words = [f"w{k}" for k in draw.integers(0, 10**6, size)]
            cut = int(size * kept)
            made.append((" ".join(words), " ".join(words[:cut] + [f"v{k}" for k in draw.integers(0, 10**6, size - cut)])))
    return [*made, (None, ""), ("", " \n\t "), ("", "one"), (None, made[-1][0]), ("One TWO", "one two"), ("é漢字 a b c d", "é漢字 a b c d")]


def test_likeness_is_close_to_the_exact_share(spark, pairs):
    frame = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "k int, a string, b string")
    made = frame.select("k", fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    rows = made.select("*", fingerprints.likeness("a", "b").alias("near")).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        exact = alike(*(text or "" for text in pairs[row["k"]]))
        assert abs(row["near"] - exact) < 0.12, (pairs[row["k"]][0], exact, row["near"])
        assert (exact < 1) or (row["a"] == row["b"] and row["near"] == 1)
        assert len(row["a"]) in (0, fingerprints.BINS)


def test_estimate_has_no_bias(spark):
    draw = np.random.default_rng(5)
    for size in (60, 600):  # with and without empty bins
        misses = []
        for _ in range(200):
            common, ours, others = (draw.integers(0, 2**64, n, dtype=np.uint64) for n in (size, size // 4, size // 4))
            a, b = (fingerprints.digits(np.unique(np.concatenate((common, own)))) for own in (ours, others))
            equal = np.mean([x == y for x, y in zip(a, b, strict=True)])
            misses.append((equal - 1 / 16) / (15 / 16) - size / (size + 2 * (size // 4)))
        assert abs(np.mean(misses)) < 0.015 and np.std(misses) < 0.08


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(fingerprints.fingerprint(F.col("text"))).count() == 0
