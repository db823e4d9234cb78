"""Collocations against plain counting, on made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from cityline.llm import collocations


def expected(rows, least, most):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    made = []
    for lang, f in counts.items():
        total = sum(n for phrase, n in f.items() if len(phrase) == 1)
        often = {phrase: n for phrase, n in f.items() if len(phrase) > 1 and n >= least}
        scored = []
        for phrase, a in often.items():
            if any(100 * n >= 50 * a and phrase in (longer[:2], longer[1:]) for longer, n in often.items() if len(longer) == 3 > len(phrase)):
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        made += [(lang, i, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(made)


@pytest.mark.parametrize("small", [False, True])
def test_phrases_equal_plain_counts(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(collocations, "BUCKET_BYTES", 500)
    draw = np.random.default_rng(4)
    vocabulary = ["of", "the", "The", "New", "york", "city", "é", "ÉA", "漢字", "a", "b", "c", "(x)", "don't"]
    rows = [("en", None), (None, ""), ("en", " \t.,"), ("fr", "one two"), ("fr", "one two"), (None, "un\tdeux trois. " * 30)]
    for k in range(120):
        words = draw.choice(vocabulary, draw.integers(1, 80), p=np.arange(14, 0, -1) / 105).tolist()
        words += ["new york city", "in front of", "as well"][k % 3 : k % 3 + 1] * int(draw.integers(0, 3))
        gaps = draw.choice([" ", "  ", "\t", ", ", ".", "\n", "! "], len(words), p=[0.7, 0.05, 0.05, 0.05, 0.05, 0.05, 0.05])
        rows.append((["en", "fr", "en"][k % 3], "".join(w + g for w, g in zip(words, gaps, strict=True))))
    docs = spark.createDataFrame([(*row, 1, "clash") for row in rows], "lang string, text string, size int, word string")
    for most in (2000, 7):
        got = sorted(tuple(row) for row in collocations.collocations(docs, most=most).collect())
        assert got == expected(rows, 10, most)
    assert len(got) == 7 * 2 + 1 or len(got) > 10
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_merging_keeps_elements_with_equal_keys_apart():
    draw = np.random.default_rng(2)
    prefixes = draw.integers(0, 3, 500).astype(np.uint64)
    nexts = draw.integers(0, 4, 500).astype(np.uint64)  # all alike in their upper bits
    want = Counter(zip(prefixes.tolist(), nexts.tolist(), strict=True))
    got = [part.tolist() for part in collocations.merged(prefixes, nexts, np.ones(500, np.int64))]
    assert len(got[0]) == len(want)
    assert {(p, n): c for p, n, c in zip(*got, strict=True)} == want


def test_parts_of_stripes_leave_a_task_together():
    words = [f"w{k}" for k in range(400)]
    rows = pd.DataFrame({"lang": ["en", "fr"], "text": [" ".join(words)] * 2})
    frames = list(collocations._stripes(50, iter([rows])))  # words, pairs and triples of each language
    assert [(frame["lang"].iloc[0], frame["size"].iloc[0]) for frame in frames] == [(lang, size) for lang in ("en", "fr") for size in (0, 1, 2)]
    assert all(frame["bucket"].is_unique for frame in frames)
    assert [sum(map(len, frame["counts"])) // 4 for frame in frames] == [400, 399, 398] * 2
