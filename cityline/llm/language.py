"""Language identification in two steps: first the family, then the language within it.

Texts become counts of letter n-grams, hashed into a fixed number of places. Linear support
vector machines, one for each pair of classes, vote: a first set on language families, then a
set for each family on the languages in it, so that close relatives are told apart by what
differs between them only. The whole text counts.

``und`` with score 0 stands for a null text, a text without a letter, and any text when no
labelled row was there to learn from. Every input row gives one output row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityline.llm.batches import send_few_rows

PLACES = 4096
GRAMS = (1, 2, 3)

# Families of common languages by their two-letter codes; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def features(text: str) -> np.ndarray | None:
    """Unit vector of n-gram counts, each damped by its square root; None without a letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    plain = codes < 128
    letter = ~plain | ((codes >= 97) & (codes <= 122))
    if not (letter & plain).any() and not any(map(str.isalpha, text)):
        return None
    codes = np.where(letter, codes, np.uint32(32))
    codes = np.concatenate(([32], codes[(codes != 32) | (np.roll(codes, 1) != 32)], [32])).astype(np.uint32)
    counts = np.zeros(PLACES)
    rolled = np.zeros(codes.size, np.uint32)
    for n in range(1, max(GRAMS) + 1):
        rolled = (rolled[: codes.size - n + 1] + codes[n - 1 :]) * np.uint32(2654435761)
        counts += np.bincount(rolled >> np.uint32(20), minlength=PLACES)
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def _machine(x: np.ndarray, side: np.ndarray, cost: float = 10.0, rounds: int = 150) -> np.ndarray:
    """Weights and offset of a linear machine with squared hinge loss, by accelerated gradient steps."""
    x = np.column_stack((x, np.ones(len(x), np.float32)))
    share = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1)).astype(np.float32)
    at = before = np.zeros(x.shape[1], np.float32)
    step = 1 / (1 / cost + 4)
    for k in range(rounds):
        ahead = at + k / (k + 3) * (at - before)
        slack = np.maximum(0, 1 - side * (x @ ahead))
        before, at = at, ahead - step * (ahead / cost / 100 - 2 * x.T @ (share * side * slack))
    return at


class Votes:
    """One machine for each pair of classes."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        machines = []
        for a, b in self.pairs:
            own = (labels == self.classes[a]) | (labels == self.classes[b])
            machines.append(_machine(x[own], np.where(labels[own] == self.classes[a], 1, -1).astype(np.float32)))
        self.weights = np.array(machines).reshape(len(self.pairs), x.shape[1] + 1)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class that wins most pairs, and its mean share in the pairs it takes part in."""
        wins = np.zeros((len(x), len(self.classes)))
        for (a, b), w in zip(self.pairs, self.weights, strict=True):
            chance = 1 / (1 + np.exp(-4 * (x @ w[:-1] + w[-1])))
            wins[:, a] += chance
            wins[:, b] += 1 - chance
        best = wins.argmax(axis=1)
        share = wins.max(axis=1) / max(1, len(self.classes) - 1) if self.pairs else np.ones(len(x))
        return np.array(self.classes, object)[best], share


class LanguageModel:
    def __init__(self, x: np.ndarray, langs: np.ndarray):
        families = np.array([FAMILY.get(lang, lang) for lang in langs], object)
        self.family = Votes(x, families)
        self.within = {family: Votes(x[families == family], langs[families == family]) for family in set(families)}

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        families, sure = self.family.predict(x)
        langs = np.empty(len(x), object)
        for family in set(families):
            own = families == family
            langs[own], share = self.within[family].predict(x[own])
            sure[own] *= share
        return langs, sure


def _featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        made = [features(text) for text in rows["text"]]
        yield pd.DataFrame({"lang": rows["lang"], "x": [None if x is None else x.astype(np.float16).tobytes() for x in made]})


def train(labelled: DataFrame, sample_rows: int = 2000) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of at most ``sample_rows`` rows, as many of each language as there are, up to an equal share.

    Rows are chosen by a hash of ``doc_id``, so the sample is the same however the table is stored.
    """
    known = labelled.where("lang is not null and text is not null and doc_id is not null")
    counts = known.groupBy("lang").agg(F.count("*").alias("rows"))
    share = max(2, sample_rows // max(1, counts.count()))
    hashed = known.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash")).join(F.broadcast(counts), "lang")  # one row for each language
    # About three times the share pass by their hash alone, so no task ranks a whole language.
    hashed = hashed.where((F.col("hash") / 2.0**64 + 0.5) * F.col("rows") <= 3 * share + 50)
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    chosen = hashed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= share)
    sample = known.select("doc_id", "text", "lang").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    rows = sample.select("text", "lang").mapInPandas(_featured, "lang string, x binary").where("x is not null").toPandas()
    if rows.empty:
        return None
    x = np.frombuffer(b"".join(rows["x"]), np.float16).reshape(len(rows), PLACES).astype(np.float32)
    return LanguageModel(x, rows["lang"].to_numpy(object))


def _few(batches: Iterator[pd.DataFrame], rows: int = 256) -> Iterator[pd.DataFrame]:
    """The same rows, a few at a time, as each one needs a long vector."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def _predict(model: LanguageModel | None, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _few(batches):
        langs, scores = np.full(len(rows), "und", object), np.zeros(len(rows))
        made = [None if text is None or model is None else features(text) for text in rows["text"]]
        known = np.array([x is not None for x in made], bool)
        if known.any():
            langs[known], scores[known] = model.predict(np.array([x for x in made if x is not None]))
        yield rows.drop(columns="text").assign(lang_pred=langs, score=scores)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row."""
    send_few_rows(docs.sparkSession)
    return docs.select("doc_id", "text").mapInPandas(partial(_predict, model), "doc_id long, lang_pred string, score double")


def _known(model: LanguageModel | None, least: float, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _few(batches):
        found = pd.concat(_predict(model, iter([rows[["text"]]])))
        yield rows[((found["lang_pred"] != "und") & (found["score"] >= least)).to_numpy()]


def keep_known(docs: DataFrame, model: LanguageModel | None, least: float = 0.3) -> DataFrame:
    """The documents written in a language that the model knows, with their own columns.

    A prediction that scores below ``least`` counts as unknown: such texts mix languages or are no prose.
    """
    send_few_rows(docs.sparkSession)
    return docs.mapInPandas(partial(_known, model, least), docs.schema)
