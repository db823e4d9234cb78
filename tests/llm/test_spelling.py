"""Spelling variants against a brute-force search, on made-up words."""

import re
from collections import Counter

import numpy as np
import pytest

from cityline.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts, times=2):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in Counter(runs).items() if len(word) >= 5 and n >= 3}
    made = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        follows = near and -near[0][0] >= times * n
        made[word] = [near[0][1] if follows else None, word, n, len(near), -near[0][0] if follows else None]
    for word, row in made.items():
        while made[row[1]][0]:
            row[1] = made[row[1]][0]
    return {(word, *row) for word, row in made.items()}


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(8)
    stems = ["".join(draw.choice(list("abcdeéÉÿß"), draw.integers(4, 9))) for _ in range(40)]
    words = [*stems, "hamster", "hamstr", "hamsters", "hamstre", "x" * 400, "x" * 401, "x" * 399 + "y", "listen", "silent", "tinsel"]
    for stem in stems * 4:
        place = draw.integers(0, len(stem))
        words.append(stem[:place] + draw.choice(["", "a", "é"]) + stem[place + draw.integers(0, 2) :])
    share = draw.zipf(1.6, len(words)).clip(1, 60)
    drawn = draw.choice(words, 6000, p=share / share.sum())
    return [None, "", "12 34 ._-", "HAMSTER Hamster hamster HÉlLO", *(" ".join(part) for part in np.array_split(drawn, 50)), "same row words", "same row words"]


@pytest.mark.parametrize("small", [False, True])
def test_variants_equal_brute_force(spark, texts, monkeypatch, small):
    if small:  # many cells and blocks
        for name, size in (("CELL_WORDS", 5), ("CELL_QUERIES", 12), ("SAMPLE_WORDS", 60)):
            monkeypatch.setattr(spelling, name, size)
    docs = spark.createDataFrame([(k, text, "clash", 1) for k, text in enumerate(texts)], "doc_id long, text string, word string, n int")
    got = [tuple(row) for row in spelling.spelling_variants(docs).collect()]
    assert len(got) > 60 and len(set(got)) == len(got)
    assert set(got) == expected(texts)


def test_tables_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("tiny words now",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
