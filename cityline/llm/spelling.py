"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Every word is a point whose coordinates count its letters. One inserted, deleted or replaced
letter moves the point by at most two steps, so the words near a word lie in a small box around
it. For each pair of word lengths that one edit can join, k-d trees find them in two levels:

1. A tree fitted on a bounded sample of the words cuts each length's points into cells. A word
   goes to its own cell, and as a query to every cell that its box touches.
2. Inside a cell, a tree over all its words leads to small leaves. Leaves whose bounding box
   lies too far away are skipped; in the others the order of the letters decides.

The sample shapes the cells only: every word is searched for among all others. A cell with many
queries is dealt over several tasks, which return totals for each word, never pairs.

A word is a run of Latin letters (``A-Z``, ``a-z``, ``U+00C0`` to ``U+00FF``), with A-Z in lower
case. Null and empty texts have none; repeated rows count again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityline.llm.batches import send_few_rows
from cityline.session import work_dir

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LETTERS = np.concatenate((np.arange(97, 123), np.arange(0xC0, 0x100)))
MOST = 15  # a letter counts up to this often; more only blurs the boxes of very long words
LEAF = 32
HELD_WORDS = 200_000  # different words that a task counts before it passes them on
CELL_WORDS, CELL_QUERIES, SAMPLE_WORDS = 20_000, 200_000, 50_000
_COLUMN = np.zeros(256, np.intp)
_COLUMN[LETTERS] = np.arange(LETTERS.size)


def lower_ascii(text: str) -> str:
    """``text`` with A-Z, and no other letter, in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[str] = Counter()
    for rows in chain(batches, [None]):
        for text in () if rows is None else rows["text"]:
            counts.update(RUN.findall(lower_ascii(text or "")))
        if rows is not None and len(counts) < HELD_WORDS:
            continue
        yield pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})
        counts.clear()


def count_words(docs: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in ``text`` of all rows, for words of enough letters and occurrences."""
    send_few_rows(docs.sparkSession)
    counted = docs.select("text").mapInPandas(_counted, "word string, n long")
    counted = counted.where(F.char_length("word") >= letters)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


# --------------------------------------------------------------------------- trees over letter counts


def _codes(words: list[str]) -> np.ndarray:
    """The letters of equally long words, one row a word."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def _points(codes: np.ndarray) -> np.ndarray:
    points = np.zeros((len(codes), LETTERS.size), np.uint8)
    rows = np.arange(len(codes))
    for column in codes.T:
        counts = points[rows, _COLUMN[column]]
        points[rows, _COLUMN[column]] = counts + (counts < MOST)
    return points


def _split(points: np.ndarray) -> tuple[int, int] | None:
    """The letter whose counts vary most, and the count from which on a point lies above; None if all points are equal."""
    letter = int(points.astype(np.float32).var(axis=0).argmax())
    counts = np.sort(points[:, letter])
    if counts[0] == counts[-1]:
        return None
    middle = counts[len(counts) // 2]
    return letter, int(middle if middle > counts[0] else counts[counts > counts[0]][0])


def fit_cells(sample: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest counts of boxes that fill all space and hold about equally many sample points."""
    least = max(1, len(sample) // cells)
    todo = [(np.arange(len(sample)), np.zeros(LETTERS.size, np.uint8), np.full(LETTERS.size, MOST, np.uint8))]
    made = []
    while todo:
        own, low, high = todo.pop()
        cut = _split(sample[own]) if cells > 1 and len(own) >= 2 * least else None
        if cut is None:
            made.append((low, high))
            continue
        letter, count = cut
        below = sample[own, letter] < count
        under, over = high.copy(), low.copy()
        under[letter], over[letter] = count - 1, count
        todo += [(own[below], low, under), (own[~below], over, high)]
    return np.array([low for low, _ in made]), np.array([high for _, high in made])


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    todo, made = [np.arange(len(points))], []
    while todo:
        own = todo.pop()
        cut = _split(points[own]) if own.size > LEAF else None
        if cut is None:
            made += np.split(own, range(LEAF, own.size, LEAF))
        else:
            below = points[own, cut[0]] < cut[1]
            todo += [own[below], own[~below]]
    return made


def within(queries: np.ndarray, low: np.ndarray, high: np.ndarray, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a query and a box at most ``steps`` away from it, for a few thousand queries at a time.

    With one place for each letter and count, a matrix product adds up how far a point lies outside of each box.
    """
    counts = np.arange(1, MOST + 1)

    def placed(points: np.ndarray) -> np.ndarray:
        return (points[:, :, None] >= counts).reshape(len(points), -1).astype(np.float32)

    low, over = placed(low), 1 - placed(high)
    seen = np.flatnonzero(low.any(axis=0) | placed(queries.max(axis=0, keepdims=True))[0].astype(bool))
    slope, start = (over - low)[:, seen].T, low.sum(axis=1)
    for first in range(0, len(queries), 2048):
        near = placed(queries[first : first + 2048])[:, seen] @ slope <= steps + 0.5 - start
        query, box = np.nonzero(near)
        yield query + first, box


def _halves(codes: np.ndarray, skip: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first half and of the rest, less its first ``skip`` letters: one edit leaves one of them as it is."""
    middle = (codes.shape[1] - skip) // 2
    factors = np.random.default_rng(1).integers(1, 2**32, codes.shape[1], dtype=np.uint32) | np.uint32(1)
    sides = codes[:, :middle], codes[:, middle + skip :]
    return tuple((side * factors[: side.shape[1]]).sum(axis=1, dtype=np.uint32) for side in sides)


def near_words(codes: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words in ``codes`` and of words in ``others``, as long or one letter longer, that one edit turns into each other."""
    length, more = codes.shape[1], others.shape[1] - codes.shape[1]
    points = _points(others)
    leaves = _leaves(points)
    low, high = (np.array([edge(points[own], axis=0) for own in leaves]) for edge in (np.min, np.max))
    members = np.full((len(leaves), LEAF), -1)
    for place, own in enumerate(leaves):
        members[place, : own.size] = own
    halves, other_halves = _halves(codes, 0), _halves(others, more)
    at_once = max(1, 500_000 // (LEAF * (1 + length // 32)))
    for queries, boxes in within(_points(codes), low, high, 2 - more):
        for first in range(0, queries.size, at_once):
            other = members[boxes[first : first + at_once]].ravel()
            word = np.repeat(queries[first : first + at_once], LEAF)
            same = (halves[0][word] == other_halves[0][other]) | (halves[1][word] == other_halves[1][other])
            word, other = word[same & (other >= 0)], other[same & (other >= 0)]
            ours, theirs = codes[word], others[other]
            if more:
                front = np.logical_and.accumulate(ours == theirs[:, :-1], axis=1).sum(axis=1)
                back = np.logical_and.accumulate((ours == theirs[:, 1:])[:, ::-1], axis=1).sum(axis=1)
                right = front + back >= length
            else:
                right = (ours != theirs).sum(axis=1) == 1
            yield word[right], other[right]


# --------------------------------------------------------------------------- the search on Spark


STORED, VISITS, ASKS = range(3)  # a word in its own cell; a query from another cell; a query from this one


def _routed(cells: dict[int, tuple[np.ndarray, np.ndarray]], blocks: dict[int, int], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word once for each task that needs it: stored in its own cell, and as a query in the cells near it.

    Words of equal length in different cells meet in the later cell only.
    """
    for rows in batches:
        words, counts = rows["word"].to_numpy(object), rows["n"].to_numpy()
        drawn, sizes = np.array([crc32(word.encode()) for word in words], np.int64), np.array([len(word) for word in words], np.int64)

        def sent(own: np.ndarray, length: int, cell: np.ndarray, block: np.ndarray | int, role: np.ndarray | int, words=words, counts=counts) -> pd.DataFrame:
            texts = pd.Series(words[own], dtype=object)
            return pd.DataFrame({"word": texts, "n": counts[own], "length": length, "cell": cell, "block": block, "role": role})

        for length in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == length)
            points = _points(_codes(words[own].tolist()))
            home = np.zeros(own.size, np.intp)
            for word, cell in within(points, *cells[length], 0):
                home[word] = cell
            for block in range(blocks[length]):
                yield sent(own, length, home, block, STORED)
            for word, cell in within(points, *cells[length], 2):
                later = cell >= home[word]
                word, cell = word[later], cell[later]
                yield sent(own[word], length, cell, drawn[own[word]] % blocks[length], np.where(cell == home[word], ASKS, VISITS))
            if length + 1 in cells:
                for word, cell in within(points, *cells[length + 1], 1):
                    yield sent(own[word], length + 1, cell, drawn[own[word]] % blocks[length + 1], VISITS)


def _searched(rows: pd.DataFrame) -> pd.DataFrame:
    """For the words of one cell and its queries: how many near words were found, and the most frequent one."""
    words, counts, length = rows["word"].to_numpy(object), rows["n"].to_numpy(), rows["length"].iat[0]
    role, sizes = rows["role"].to_numpy(), np.array([len(word) for word in words])
    stored = np.flatnonzero(role == STORED)
    found = [np.zeros((2, 0), np.intp)]
    for kind, size in ((ASKS, length), (VISITS, length), (VISITS, length - 1)):
        asking = np.flatnonzero((role == kind) & (sizes == size))
        if asking.size and stored.size:
            for word, other in near_words(_codes(words[asking].tolist()), _codes(words[stored].tolist())):
                found.append(np.array((asking[word], stored[other])))
                if kind == VISITS:
                    found.append(found[-1][::-1])
    word, other = np.concatenate(found, axis=1)
    place = np.empty(len(words), np.intp)
    place[words.argsort()] = np.arange(len(words))
    order = np.lexsort((place[other], -counts[other], word))
    word, other = word[order], other[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    texts = {name: pd.Series(words[own[first]], dtype=object) for name, own in (("word", word), ("form", other))}
    return pd.DataFrame({**texts, "form_n": counts[other[first]], "n_near": np.diff(first, append=word.size)})


def near_totals(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and its most frequent near word (``form``, ``form_n``) for words that have any.

    ``words`` is a stored table of different words and their counts ``n``. Of several equally
    frequent near words, the first by code points counts.
    """
    sizes = {row["length"]: row["size"] for row in words.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("size")).collect()}
    share = min(1.0, SAMPLE_WORDS / max(1, sum(sizes.values())))
    sample = words.select("word").sample(share, seed=5).toPandas()["word"]
    drawn = {length: _points(_codes(own.tolist())) for length, own in sample.groupby(sample.str.len())} if len(sample) else {}
    nothing = np.zeros((0, LETTERS.size), np.uint8)
    cells = {length: fit_cells(drawn.get(length, nothing), -(-size // CELL_WORDS)) for length, size in sizes.items()}
    blocks = {length: 1 + (size + sizes.get(length - 1, 0)) // CELL_QUERIES for length, size in sizes.items()}
    dealt = words.repartition(1 + sum(sizes.values()) // CELL_WORDS)
    sent = dealt.mapInPandas(partial(_routed, cells, blocks), "word string, n long, length int, cell int, block int, role int")
    tasks = sum(len(cells[length][0]) * blocks[length] for length in sizes)  # few bytes, much work: keep them apart
    sent = sent.repartition(max(1, tasks), "length", "cell", "block")
    found = sent.groupBy("length", "cell", "block").applyInPandas(_searched, "word string, form string, form_n long, n_near long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms: every round doubles the steps that a word looks ahead."""
    spark, turn = forms.sparkSession, 0
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{folder}/0")
    while True:
        ahead = spark.read.parquet(f"{folder}/{turn}")
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ahead.join(onward, "root", "left_semi").isEmpty():
            return ahead
        turn += 1
        ahead.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(f"{folder}/{turn}")


def spelling_variants(docs: DataFrame, letters: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Every word of ``text`` with ``form``, the near word it is a variant of, and ``root``, where following forms ends.

    A word's form is its most frequent near word, if that occurs at least ``times`` as often;
    else the word has none and is its own root. ``n`` counts the word, ``form_n`` its form and
    ``n_near`` all near words. An empty table gives no rows.
    """
    spark, base = docs.sparkSession, work_dir(docs.sparkSession, "spelling")
    count_words(docs, letters, least).write.parquet(f"{base}/words")
    words = spark.read.parquet(f"{base}/words")
    words.join(near_totals(words), "word", "left").write.parquet(f"{base}/near")
    near = spark.read.parquet(f"{base}/near")
    follows = F.col("form_n") >= F.col("n") * times
    roots = _roots(near.where(follows), f"{base}/roots")
    return near.join(roots, "word", "left").select(
        "word",
        F.when(follows, F.col("form")).alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(follows, F.col("form_n")).alias("form_n"),
    )
