"""Sampled SentencePiece segmentations, reproducible by row key, and lossless decoding.

A text is a lattice of vocabulary pieces. Forward filtering sums, for every position, the weights of all
segmentations that reach it; backward sampling then draws one segmentation from the end, each with the
probability that the piece model gives it. The draws come from a hash of the row's key, the seed and the
place in the text, so a row gets the same pieces wherever and whenever it is processed.

No piece holds text from both sides of a word's first space, so the lattice falls apart into words. The words
of many texts are filtered and sampled together with numpy, each different word once.

A piece model that stores merge ranks gets weights by rank, 1 / (rank + 1); one that stores log probabilities
is used as it is. Characters outside the vocabulary are spelled in bytes. A null text stays null, an empty one
has no pieces. Every input row gives one output row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cityline.llm.shingles import BASE, mix, powers

SPACE = "▁"
WORD = re.compile(" *[^ \n]+|\n| +")
TOGETHER = 1_000_000  # characters sampled at once


class Pieces:
    """The vocabulary as sorted hashes of its pieces, with their ids and log weights."""

    def __init__(self, model: bytes, smoothing: float):
        pieces = SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(len(pieces)) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]
        names = [pieces.id_to_piece(i).replace(SPACE, " ") for i in ids]
        scores = np.array([pieces.get_score(i) for i in ids])
        ranks = bool((scores == np.round(scores)).all())
        self.bytes = np.array([pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.sizes = sorted(set(map(len, names)))
        starts = np.concatenate(([0], np.cumsum([len(name) for name in names])))
        sums = self._sums("".join(names))[0]
        hashes = (sums[starts[1:]] - sums[starts[:-1]]) * powers(pow(BASE, -1, 2**64), sums.size)[starts[:-1]]
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids, np.int32)[order]
        self.filled = np.zeros(1 << 20, bool)
        self.filled[self.hashes >> np.uint64(44)] = True
        self.weights = (smoothing * (-np.log(1 - scores) if ranks else scores))[order].astype(np.float32)

    @staticmethod
    def _sums(text: str) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        sums = np.zeros(codes.size + 1, np.uint64)
        np.cumsum(mix(codes + np.uint64(1)) * powers(BASE, codes.size + 1)[:-1], out=sums[1:])
        return sums, codes

    def lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Forward filtering of all words: where they end, and the edges into every position.

        An edge has its running probability plus its position's number, the position it comes from, and its piece.
        """
        sums, codes = self._sums("".join(words))
        down = powers(pow(BASE, -1, 2**64), sums.size)
        lengths = np.array(list(map(len, words)))
        ends = np.cumsum(lengths)
        depth = np.arange(codes.size) - np.repeat(ends - lengths, lengths) + 1
        into, size, piece, weight = [], [], [], []
        for length in self.sizes:
            at = np.flatnonzero(depth >= length)
            if not at.size:
                break
            hashes = (sums[at + 1] - sums[at + 1 - length]) * down[at + 1 - length]
            hit = self.filled[hashes >> np.uint64(44)]  # most stretches are no piece and are told by their first bits
            place = np.minimum(np.searchsorted(self.hashes, hashes[hit]), self.hashes.size - 1)
            same = self.hashes[place] == hashes[hit]
            found = place[same]
            hit[hit] = same
            into.append(at[hit].astype(np.int32))
            piece.append(self.ids[found])
            weight.append(self.weights[found])
            if length == 1:  # spelled in bytes: a number below zero stands for several
                other = at[~hit]
                into.append(other.astype(np.int32))
                piece.append(np.where(codes[other] < 128, self.bytes[codes[other] & 127], -1 - codes[other].astype(np.int32)).astype(np.int32))
                weight.append(np.full(other.size, -20.0, np.float32))
            size.append(np.full(at.size if length == 1 else found.size, length, np.int32))
        into, size, piece, weight = map(np.concatenate, (into, size, piece, weight))
        order = np.argsort(into, kind="stable")
        into, back, piece, weight = into[order], into[order] + 1 - size[order], piece[order], weight[order]
        chance, total = np.empty(into.size), np.zeros(codes.size + 1)
        level = depth[into]
        by_level = np.argsort(level.astype(np.uint16) if level.max() < 65536 else level, kind="stable")
        steps = np.concatenate(([0], np.cumsum(np.bincount(level)[1:])))
        for first, last in zip(steps[:-1], steps[1:], strict=True):
            edges = by_level[first:last]
            inside = back[edges] > into[edges] + 1 - level[edges]  # a word's start has weight one
            value = weight[edges] + np.where(inside, total[back[edges]], 0.0)
            groups = np.flatnonzero(np.concatenate(([True], into[edges][1:] != into[edges][:-1])))
            counts = np.diff(np.append(groups, edges.size))
            top = np.maximum.reduceat(value, groups)
            share = np.exp(value - np.repeat(top, counts))
            masses = np.add.reduceat(share, groups)
            chance[edges] = share / np.repeat(masses, counts)
            total[into[edges][groups] + 1] = top + np.log(masses)
        running = np.cumsum(chance)
        groups = np.flatnonzero(np.concatenate(([True], into[1:] != into[:-1])))
        before = np.repeat((running - chance)[groups], np.diff(np.append(groups, into.size)))
        return ends, into + np.minimum(running - before, 1.0), back, piece


@lru_cache(maxsize=1)
def _pieces(model: bytes, smoothing: float) -> Pieces:
    return Pieces(model, smoothing)


def _sampled(lattice: tuple, lengths: np.ndarray, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backward sampling for many words at once: their pieces in order, and how many each has."""
    ends, upto, back, piece = lattice
    open_, steps, counts = np.argsort(words, kind="stable"), [], np.zeros(words.size, np.int64)  # near edges are searched together
    keys, at = keys[open_], ends[words[open_]]
    first = at - lengths[words[open_]]
    while open_.size:
        keys = mix(keys + np.uint64(BASE))
        draw = (keys >> np.uint64(12)).astype(float) / 2.0**52
        edge = np.searchsorted(upto, at - 1 + draw * (1 - 1e-8), side="right")
        steps.append((open_, piece[edge]))
        counts[open_] += 1
        at = back[edge]
        more = at > first
        open_, at, first, keys = open_[more], at[more], first[more], keys[more]
    last, out = np.cumsum(counts) - 1, np.empty(int(counts.sum()), np.int64)
    for number, (own, pieces) in enumerate(steps):
        out[last[own] - number] = pieces
    return out, counts


def _encode(model: bytes, smoothing: float, seed: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    vocabulary = _pieces(model, smoothing)
    for batch in batches:
        sizes = batch["text"].str.len().fillna(0).cumsum() // TOGETHER
        for _, rows in batch.groupby(sizes):
            known: dict[str, int] = {}
            words = [[known.setdefault(word, len(known)) for word in WORD.findall(" " + text)] if text else [] for text in rows["text"]]
            counts = [len(own) for own in words]
            pieces, cuts = np.empty(0, np.int64), np.zeros(len(rows) - 1, np.int64)
            if known:
                places = np.concatenate([np.arange(n, dtype=np.uint64) for n in counts])
                keys = mix(np.repeat(rows["key"].to_numpy(np.int64).view(np.uint64), counts) + np.uint64(seed)) + places
                flat = np.array(list(chain.from_iterable(words)))
                lengths = np.array(list(map(len, known)))
                pieces, made = _sampled(vocabulary.lattice(list(known)), lengths, flat, mix(keys))
                cuts = np.concatenate(([0], np.cumsum(made)))[np.cumsum(counts)[:-1]]
            own = [_spelled(vocabulary, part) for part in np.split(pieces, cuts)]
            yield rows.drop(columns=["text", "key"]).assign(pieces=[None if text is None else ids for text, ids in zip(rows["text"], own, strict=True)])


def _spelled(vocabulary: Pieces, pieces: np.ndarray) -> np.ndarray:
    if pieces.size and pieces.min() < 0:
        runs = [[p] if p >= 0 else [vocabulary.bytes[b] for b in chr(-1 - p).encode("utf-8", "surrogatepass")] for p in pieces.tolist()]
        pieces = np.array([p for run in runs for p in run])
    return pieces.astype(np.int32)


def _decode(model: bytes, batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    pieces = SentencePieceProcessor(model_proto=model)
    spelled = [
        bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace(SPACE, " ").encode() for i in range(len(pieces))
    ]
    for rows in batches:
        yield rows.map(lambda ids: None if ids is None else b"".join(map(spelled.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass"))


def encode_sampled(docs: DataFrame, model: str, key: str = "doc_id", seed: int = 0, smoothing: float = 1.0) -> DataFrame:
    """``key`` and ``pieces``, the ids of one sampled segmentation of ``text``; ``model`` is the path of a piece model.

    A larger ``smoothing`` favours likely segmentations, 0 draws among all alike. Rows with equal keys and texts get equal pieces.
    """
    with open(model, "rb") as file:
        data = file.read()
    keyed = docs.select(key, "text", F.xxhash64(key).alias("key"))
    kind = docs.schema[key].dataType.simpleString()
    return keyed.mapInPandas(partial(_encode, data, smoothing, seed), f"`{key}` {kind}, pieces array<int>")


def decoded(pieces: str, model: str) -> Column:
    """The text that column ``pieces`` was made from."""
    with open(model, "rb") as file:
        data = file.read()

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _decode(data, batches)

    return F.pandas_udf(run, "string")(pieces)
