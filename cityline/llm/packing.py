"""Pack documents into training sequences of fixed length, next to documents that share their vocabulary.

The tokenized table is sorted by MinHashes that favour rare tokens, so that documents which share such
tokens mostly lie together wherever they were stored, and cut into shards, runs of rows of about
``SHARD_TOKENS`` tokens. A shard gets a BM25 inverted index over token ids, with document frequencies
counted over the whole table. Starting from a seed document, the unused documents most like it, by all of
its tokens, fill the rest of its window; the one that crosses the window's end goes on in the next window
and is the next seed.

Documents are cut at window ends, so windows are full. What is left of a shard goes into sequences whose
lengths are powers of two, which need no padding. Every token lies in exactly one piece. A null text
counts as empty and has only the end token. Repeated rows are packed as rows of their own.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from cityline.session import work_dir

WINDOW = 4096
SHARD_TOKENS = 4_000_000
KEYS = 3
K1, B = 1.2, 0.75
COMMON = 8  # tokens in over 1 / COMMON of a shard's documents are kept as a weight for each document
KNOWN_CHUNKS = 600_000
TEXT_BYTES = 12_000_000  # texts tokenized at once

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Chunks(dict):
    """Token ids, as bytes, of the stretches between spaces, for vocabularies that never join text across white space.

    Stretches seen before are looked up. At ``KNOWN_CHUNKS`` the table starts anew, which bounds memory and changes no result.
    """

    WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@[-`{-~]*)")

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.merges = self.tokenizer.model
        apart = [self._encoded(part) for part in ("of", "The", "end,", "of")]
        if self._encoded("of The\nend, of") != b"".join(apart):
            raise ValueError("this tokenizer joins text across white space or gives it tokens of its own")
        self.plain = "end_of_word_suffix" in spec and "Lowercase" in spec
        whole = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelt = {ord(letter): whole.pre_tokenize_str(letter)[0][0] for letter in map(chr, range(0xDF, 0x100))}

    def _encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        return self._keep(chunk, self._encoded(chunk))

    def _keep(self, chunk: str, ids: bytes) -> bytes:
        if len(self) >= KNOWN_CHUNKS:
            self.clear()
        self[chunk] = ids
        return ids

    def _looked_up(self, chunk: str) -> bytes:
        if not self.plain or not (match := self.WORD.fullmatch(chunk)):
            return self[chunk]
        word, marks = match.groups()
        word = word.lower()
        ids = self.get(word)
        if ids is None:  # only the merges are left to apply
            spelt = word if word.isascii() else word.translate(self.spelt)
            ids = self._keep(word, array("I", [token.id for token in self.merges.tokenize(spelt)]).tobytes())
        return ids + self[marks] if marks else ids  # marks after a word are tokens of their own

    def encode(self, text: str) -> bytes:
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.StringArray) -> Iterator[bytes]:
        """Token ids of each text. What the texts repeat is looked up once."""
        data, ends = _spaced(texts)
        cuts = np.concatenate(([0], np.flatnonzero(data == 32) + 1))
        coded = pa.Array.from_buffers(pa.large_binary(), cuts.size - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        different = coded.dictionary.buffers()[2].to_pybytes().decode().split(" ")[: len(coded.dictionary)]
        ids = pa.array(map(self._looked_up, different), pa.large_binary()).take(coded.indices)
        _, bounds, joined = ids.buffers()
        ends = np.frombuffer(bounds, np.int64)[np.searchsorted(cuts, ends)].tolist()
        for start, end in zip([0, *ends], ends, strict=False):
            yield joined[start:end].to_pybytes() if end > start else b""


def _spaced(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, each text with a space after it and for every newline, and where each text ends."""
    joined = pc.binary_join_element_wise(texts.cast(pa.large_binary()), *pa.array([b" ", b""], pa.large_binary()))
    _, bounds, data = joined.buffers()
    ends = np.frombuffer(bounds, np.int64)[1 : len(joined) + 1]
    data = np.frombuffer(data, np.uint8)[: ends[-1]].copy()
    data[data == 10] = 32
    return data, ends


@lru_cache(maxsize=1)
def _chunks(spec: str) -> Chunks:
    return Chunks(spec)


def _tokenize(spec: str, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks, end = _chunks(spec), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_BYTES, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(sizes)], strict=True):
            rows = batch.slice(start, stop - start)
            ids = [np.frombuffer(data + end, "<u4") for data in chunks.encode_all(rows["text"])]
            narrow = [own.astype("<u2").tobytes() if own.max() < 65536 else own.tobytes() for own in ids]
            columns = [rows["doc_id"], pa.array([own.size for own in ids], pa.int64()), pa.array(narrow, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tokens", "ids"])


def _ids(data: bytes, tokens: int) -> np.ndarray:
    return np.frombuffer(data, "<u2" if len(data) == 2 * tokens else "<u4")


def _different(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids in order, and how often each occurs; a stable sort of short integers takes linear time."""
    ordered = np.sort(ids, kind="stable")
    first = np.concatenate(([0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, [ids.size]))
    return ordered[first[:-1]], np.diff(first)


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    _chunks.cache_clear()  # tokenizing is done, and its table would take up the worker's memory from here on
    counts = np.zeros(65536, np.int64)
    for rows in batches:
        for data, tokens in zip(rows["ids"], rows["tokens"], strict=True):
            own, _ = _different(_ids(data, tokens))
            if own[-1] >= counts.size:
                counts = np.concatenate((counts, np.zeros(int(own[-1]) + 1, np.int64)))
            counts[own] += 1
    held = np.flatnonzero(counts)
    yield pd.DataFrame({"token": held, "docs": counts[held]})


def lexical_keys(ids: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """For each row of ``draws`` the text's token with the smallest draw.

    With exponential draws over squared rarity, two texts agree on it as often as their tokens, weighted so, overlap.
    """
    return ids[np.argmin(draws.take(ids, axis=1), axis=1)]


def _keyed(rarity: np.ndarray, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    draws = np.random.default_rng(0).exponential(size=(KEYS, rarity.size)) / rarity**2
    place = TaskContext.get().partitionId() << 40
    for rows in batches:
        keys = [lexical_keys(_ids(data, tokens), draws) for data, tokens in zip(rows["ids"], rows["tokens"], strict=True)]
        found = np.array(keys, np.int64).reshape(-1, KEYS)
        yield rows.assign(**{f"key{i}": found[:, i] for i in range(KEYS)}, place=np.arange(place, place + len(rows)))
        place += len(rows)


def retrieval_order(docs: list[np.ndarray], rarity: np.ndarray, mean_tokens: float, window: int) -> np.ndarray:
    """The order in which a shard's documents fill windows."""
    n = len(docs)
    terms, owners, weights = [], [], []
    for i, ids in enumerate(docs):
        own, times = _different(ids)
        weight = rarity[own] * times * (K1 + 1) / (times + K1 * (1 - B + B * ids.size / mean_tokens))
        terms.append(own)
        owners.append(np.full(own.size, i))
        weights.append(weight)
    term = np.concatenate(terms)
    by_term = np.argsort(term, kind="stable")
    term, owner, weight = term[by_term], np.concatenate(owners)[by_term], np.concatenate(weights)[by_term]
    found, count = np.unique(term, return_counts=True)
    common, row = found[count * COMMON > n], np.full(rarity.size, -1)
    row[common] = np.arange(common.size)
    often = row[term] >= 0
    dense = np.zeros((common.size, n))
    dense[row[term[often]], owner[often]] = weight[often]
    term, owner, weight = term[~often], owner[~often], weight[~often]
    bounds = np.searchsorted(term, np.arange(rarity.size + 1))
    lengths = np.array([ids.size for ids in docs])
    indexed = np.arange(n)  # the documents in the index; postings hold their places in it
    unused, order, filled, first = np.ones(n, bool), [], 0, 0
    seed = -1
    while len(order) < n:
        if seed < 0:
            while not unused[first]:
                first += 1
            seed = first
            unused[seed] = False
            order.append(seed)
            filled += int(lengths[seed])
        room = -filled % window
        if n - len(order) < 0.8 * indexed.size:  # documents already placed leave the index
            stay = unused[indexed]
            live, place = stay[owner], np.cumsum(stay) - 1
            term, owner, weight = term[live], place[owner[live]], weight[live]
            bounds, indexed, dense = np.searchsorted(term, np.arange(rarity.size + 1)), indexed[stay], dense.compress(stay, axis=1)
        asked, seed = terms[seed], -1
        if not room:
            continue
        rows = row[asked]
        spans = [slice(bounds[t], bounds[t + 1]) for t in asked[rows < 0]]
        scores = np.zeros(indexed.size)
        for i in rows[rows >= 0]:
            scores += dense[i]
        if spans:
            scores += np.bincount(np.concatenate([owner[s] for s in spans]), np.concatenate([weight[s] for s in spans]), indexed.size)
        taken = _likest(scores, indexed, unused, lengths, room)
        unused[taken] = False
        order += taken.tolist()
        filled += int(lengths[taken].sum())
        if taken.size and filled % window:
            seed = int(taken[-1])
    return np.array(order)


def _likest(scores: np.ndarray, indexed: np.ndarray, unused: np.ndarray, lengths: np.ndarray, room: int) -> np.ndarray:
    """Unused documents by falling score, then place, up to the one that reaches the end of ``room``."""
    free = unused[indexed]
    scores, left = scores[free], indexed[free]
    best = 64
    while True:
        near = np.flatnonzero(scores >= np.partition(scores, -best)[-best]) if best < left.size else np.arange(left.size)
        ranked = left[near[np.argsort(-scores[near], kind="stable")]]
        ends = np.cumsum(lengths[ranked])
        if near.size == left.size or ends[-1] >= room:
            return ranked[: np.searchsorted(ends, room) + 1]
        best *= 8


def _pieces(ids: np.ndarray, docs: list[np.ndarray], order: np.ndarray, window: int, first_sequence: int) -> pd.DataFrame:
    ends = np.cumsum([docs[i].size for i in order])
    total = int(ends[-1])
    cuts = list(range(0, total - total % window + 1, window))
    for power in reversed(range(window.bit_length())):
        if total % window >> power & 1:
            cuts.append(cuts[-1] + (1 << power))
    edges = np.union1d(cuts, np.concatenate(([0], ends)))
    start, length = edges[:-1], np.diff(edges)
    place = np.searchsorted(ends, start, side="right")
    sequence = np.searchsorted(cuts, start, side="right") - 1
    doc = order[place]
    inside = start - (ends[place] - np.array([docs[i].size for i in doc]))
    sums = [zlib.crc32(docs[i][a : a + n].astype("<u4").tobytes()) for i, a, n in zip(doc, inside, length, strict=True)]
    return pd.DataFrame(
        {
            "doc_id": ids[doc],
            "start": inside,
            "length": length,
            "ids_crc32": sums,
            "doc_tokens": [docs[i].size for i in doc],
            "sequence_id": first_sequence + sequence,
            "offset": start - np.array(cuts)[sequence],
        }
    )


def _pack(rarity: np.ndarray, mean_tokens: float, window: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sequence = TaskContext.get().partitionId() << 40
    held: list[pd.DataFrame] = []

    def shard() -> pd.DataFrame:
        nonlocal sequence
        rows = pd.concat(held)
        docs = [_ids(data, tokens) for data, tokens in zip(rows["ids"], rows["tokens"], strict=True)]
        made = _pieces(rows["doc_id"].to_numpy(), docs, retrieval_order(docs, rarity, mean_tokens, window), window, sequence)
        sequence = int(made["sequence_id"].max()) + 1
        held.clear()
        return made

    for rows in batches:
        shards = (rows["tokens"].cumsum() // SHARD_TOKENS).to_numpy()
        for number in np.unique(shards):
            held.append(rows[shards == number])
            if sum(part["tokens"].sum() for part in held) >= SHARD_TOKENS:
                yield shard()
    if held:
        yield shard()


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = WINDOW) -> DataFrame:
    """One row for each piece of a document in a sequence; ``tokenizer`` is the path of a ``tokenizers`` file.

    The driver reads that file and sends it along, and holds one number for each entry of its vocabulary.
    ``window`` is a power of two.
    """
    spark, base = docs.sparkSession, work_dir(docs.sparkSession, "packing")
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    tokenized = texts.mapInArrow(partial(_tokenize, spec, end_id), "doc_id long, tokens long, ids binary")
    tokenized.write.parquet(f"{base}/tokens")
    stored = spark.read.parquet(f"{base}/tokens")
    total, tokens = stored.agg(F.count("*"), F.sum("tokens")).first()
    counts = stored.select("tokens", "ids").mapInPandas(_frequencies, "token long, docs long").groupBy("token").agg(F.sum("docs").alias("docs"))
    frequency = counts.toPandas()
    in_docs = np.zeros(int(frequency["token"].max()) + 1 if len(frequency) else 1)
    in_docs[frequency["token"].to_numpy(int)] = frequency["docs"]
    rarity = np.log1p((total - in_docs + 0.5) / (in_docs + 0.5))
    keys = [f"key{i}" for i in range(KEYS)]
    keyed = stored.mapInPandas(partial(_keyed, rarity), f"doc_id long, tokens long, ids binary, {' long, '.join(keys)} long, place long")
    parts = max(1, round((tokens or 0) / SHARD_TOKENS))
    near = keyed.repartitionByRange(parts, *keys, "place").sortWithinPartitions(*keys, "place")
    return near.select("doc_id", "tokens", "ids").mapInPandas(partial(_pack, rarity, (tokens or 1) / max(total, 1), window), PIECES)
