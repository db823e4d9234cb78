"""Collocations: phrases of two or three words that stand together more often than their parts suggest.

Texts are cut at ``.,;:!?`` and line ends into pieces, and pieces at spaces and tabs into words,
with A-Z in lower case. Everything is counted for each language apart.

The counts are kept as stripes: every prefix, of one or two words, owns a counter of the words
that follow it. A task builds the stripes of its own texts; equal stripes then merge element by
element. The merged stripes hold all that the scores need: their elements are the extensions of a
prefix (phrase counts), their totals, taken over all ends, are the counts of the prefixes, and
their largest elements tell whether a longer phrase accounts for a shorter one.

The stripe of a frequent prefix would outgrow a task, so stripes are cut by a hash of the
following word, and each part merges elsewhere. Words and prefixes travel as 64-bit hashes; two of
a billion different prefixes share one with a chance of about 3 in 100.

Null and empty texts have no words, repeated rows count again, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityline.llm.batches import gathered, send_few_rows
from cityline.llm.shingles import mix, together, word_hashes
from cityline.session import work_dir

BUCKET_BYTES = 4_000_000  # text whose stripes merge in one task
FRAME_ELEMENTS = 200_000  # elements of stripes that leave a task at once, about
PARTS = 64  # of a language's phrases, ranked apart before the last ranking
_PIECE_END, _APART = np.zeros(256, bool), np.zeros(256, bool)
_PIECE_END[list(b".,;:!?\n\x0b\x0c\r")] = True
_APART[list(b" \t")] = True
_APART |= _PIECE_END
_HIGH = np.uint64(0xFFFFFFFFFF000000)


def both(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One hash for two words in a row."""
    return mix(first) + last


def merged(prefixes: np.ndarray, nexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stripes with the counts of equal elements added up, a prefix's elements side by side."""
    key = (mix(prefixes) & _HIGH) | (nexts >> np.uint64(40))
    order = key.argsort()
    for _ in range(2):
        prefixes_, nexts_, key_ = prefixes[order], nexts[order], key[order]
        new = np.ones(order.size, bool)
        new[1:] = (prefixes_[1:] != prefixes_[:-1]) | (nexts_[1:] != nexts_[:-1])
        if not (new[1:] & (key_[1:] == key_[:-1])).any():
            break
        order = np.lexsort((nexts, prefixes, key))  # different elements with one key may have mixed
    first = np.flatnonzero(new)
    return prefixes_[first], nexts_[first], np.add.reduceat(counts[order], first) if first.size else counts[:0]


def _words(texts: pd.Series, seed: int) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """Hashes of all words in order, whether the next word follows in the same piece, and the different words with their counts."""
    hashes, joined, known = [], [], []
    for held in together(texts):
        data = b"\n".join(held).lower()
        starts, own = word_hashes(data, _APART)
        if not own.size:
            continue
        own = mix(own + np.uint64(seed))
        codes = np.frombuffer(data, np.uint8)
        piece = np.cumsum(_PIECE_END[codes])[starts]
        hashes.append(own)
        joined.append(np.append(piece[1:] == piece[:-1], False))
        values, first, counts = np.unique(own, return_index=True, return_counts=True)
        gaps = np.append(np.flatnonzero(_APART[codes]), codes.size)
        ends = gaps[np.searchsorted(gaps, starts[first])]
        spelled = [data[start:end] for start, end in zip(starts[first].tolist(), ends.tolist(), strict=True)]
        known.append(pd.DataFrame({"hash": values, "f": counts, "word": pd.Series(spelled, dtype=object)}))
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, bool), pd.DataFrame({"hash": [], "f": [], "word": []})
    table = pd.concat(known).groupby("hash", as_index=False).agg(f=("f", "sum"), word=("word", "first"))
    return np.concatenate(hashes), np.concatenate(joined), table


def _stripes(buckets: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parts of stripes, one row for each bucket and prefix length; length 0 carries the words themselves."""
    for rows in gathered(batches):
        for lang, texts in rows.groupby("lang")["text"]:
            words, joined, table = _words(texts, crc32(lang.encode()))
            if not words.size:
                continue
            own = table["hash"].to_numpy(np.uint64)
            bucket = (own % np.uint64(buckets)).astype(np.int32)
            order = bucket.argsort(kind="stable")
            spelled, counts = table["word"].to_numpy(object)[order], table["f"].to_numpy(np.int64)[order]
            yield from _parts(lang, 0, bucket[order], own[order], own[:0], counts, spelled)
            pairs = np.flatnonzero(joined)
            triples = pairs[joined[pairs + 1]] if pairs.size else pairs
            for size, at in ((1, pairs), (2, triples)):
                if not at.size:
                    continue
                prefix = words[at] if size == 1 else both(words[at], words[at + 1])
                prefix, following, counts = merged(prefix, words[at + size], np.ones(at.size, np.int64))
                bucket = (mix(prefix + (following >> np.uint64(54))) % np.uint64(buckets)).astype(np.int32)
                order = bucket.argsort(kind="stable")
                yield from _parts(lang, size, bucket[order], prefix[order], following[order], counts[order])


def _parts(
    lang: str, size: int, bucket: np.ndarray, prefixes: np.ndarray, nexts: np.ndarray, counts: np.ndarray, words: np.ndarray | None = None
) -> Iterator[pd.DataFrame]:
    """One row for each run of equal ``bucket``, many to a frame: the frames grow in number with the elements, not with the buckets."""
    edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), bucket.size)
    starts = np.arange(bucket.size)
    if size:  # elements with one prefix share it
        starts = starts[(np.diff(bucket, prepend=-1) != 0) | (np.diff(prefixes, prepend=~prefixes[0]) != 0)]
        prefixes = prefixes[starts]
    lengths = np.diff(starts, append=bucket.size).astype(np.uint32) if size else np.zeros(0, np.uint32)
    counts = counts.astype(np.uint32)
    stripes = np.searchsorted(starts, edges)
    step = 1 + (edges.size - 1) * FRAME_ELEMENTS // bucket.size
    for at in range(0, edges.size - 1, step):
        here = list(pairwise(edges[at : at + step + 1].tolist()))
        there = list(pairwise(stripes[at : at + step + 1].tolist()))
        yield pd.DataFrame(
            {
                "lang": lang,
                "size": size,
                "bucket": bucket[edges[at : at + len(here)]],
                "prefixes": [prefixes[i:j].tobytes() for i, j in there],
                "lengths": [lengths[i:j].tobytes() for i, j in there],
                "nexts": [nexts[i:j].tobytes() for i, j in here],
                "counts": [counts[i:j].tobytes() for i, j in here],
                "words": [b"" if words is None else b" ".join(words[i:j]) for i, j in here],
            }
        )


_SENT = "lang string, size int, bucket int, prefixes binary, lengths binary, nexts binary, counts binary, words binary"
_MERGED = "size int, prefix long, next long, joined long, f long, word string, lang string"


def _frequent(least: int):
    """The merged stripes of a bucket, without elements too rare for a phrase; size 0 gives words, -1 all words of a language."""

    def read(column: pd.Series, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(column), kind)

    def table(size: int, prefixes: np.ndarray, nexts: np.ndarray, f: np.ndarray, words: list[str], lang: str) -> pd.DataFrame:
        hashes = {"prefix": prefixes, "next": nexts, "joined": both(prefixes, nexts)}
        texts = {"word": pd.Series(words, dtype=object), "lang": pd.Series([lang] * f.size, dtype=object)}
        return pd.DataFrame({"size": size, **{name: column.view(np.int64) for name, column in hashes.items()}, "f": f, **texts})

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        made = []
        for lang, own in rows[rows["size"] == 0].groupby("lang"):
            hashes, counts = read(own["prefixes"], np.uint64), read(own["counts"], np.uint32).astype(np.int64)
            values, first, group = np.unique(hashes, return_index=True, return_inverse=True)
            totals = np.zeros(values.size, np.int64)
            np.add.at(totals, group, counts)
            often = np.flatnonzero(totals >= least)
            spelled = b" ".join(own["words"]).split(b" ")
            words = [spelled[place].decode("utf-8", "replace") for place in first[often]]
            made.append(table(0, values[often], values[often], totals[often], words, lang))
            made.append(table(-1, values[:1], values[:1], totals.sum(keepdims=True), [""], lang))
        for size, own in rows[rows["size"] > 0].groupby("size"):
            prefixes = np.repeat(read(own["prefixes"], np.uint64), read(own["lengths"], np.uint32))
            prefixes, nexts, counts = merged(prefixes, read(own["nexts"], np.uint64), read(own["counts"], np.uint32).astype(np.int64))
            often = counts >= least
            made.append(table(size, prefixes[often], nexts[often], counts[often], [""] * int(often.sum()), ""))
        return pd.concat(made, ignore_index=True)

    return run


def count_phrases(docs: DataFrame, least: int, folder: str) -> DataFrame:
    """Words, pairs and triples of words that occur ``least`` times, and the words of each language, as a stored table."""
    send_few_rows(docs.sparkSession)
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    buckets = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    stripes = rows.mapInPandas(partial(_stripes, buckets), _SENT).repartition(buckets, "bucket")
    stripes.groupBy("bucket").applyInPandas(_frequent(least), _MERGED).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _score(left: str, right: str) -> F.Column:
    """A million times the squared count over the counts of both parts, rounded down, without overflow."""
    return F.expr(f"(cast(1000000 as decimal(7)) * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast({left} as decimal(19)) * cast({right} as decimal(19)))")


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, percent: int = 50) -> DataFrame:
    """The ``most`` best phrases of every ``lang``, from ``text``: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut with the lowest score (the
    earliest of equals), ``n`` all words of the language. A pair inside a triple goes if the triple
    occurs at least ``percent`` in 100 times as often. A missing language is ``und``.
    """
    counts = count_phrases(docs, least, work_dir(docs.sparkSession, "collocations"))
    words = counts.where("size = 0").select("prefix", "word", "f", "lang")

    def word(name: str) -> DataFrame:
        return words.select(F.col("prefix").alias(name), F.col("word").alias(f"{name}_word"), F.col("f").alias(f"{name}_f"), F.col("lang").alias(f"{name}_lang"))

    pairs = counts.where("size = 1").select(F.col("prefix").alias("x"), F.col("next").alias("y"), F.col("joined").alias("xy"), F.col("f").alias("a"))
    triples = counts.where("size = 2").select(F.col("prefix").alias("xy"), F.col("next").alias("z"), F.col("f").alias("a"))
    triples = triples.join(pairs.withColumnRenamed("a", "xy_f"), "xy")
    triples = triples.join(pairs.select(F.col("x").alias("y"), F.col("y").alias("z"), F.col("a").alias("yz_f")), ["y", "z"])

    longer = triples.select("x", "y", F.col("a").alias("longer")).union(triples.select("y", "z", "a"))
    longer = longer.groupBy("x", "y").agg(F.max("longer").alias("longer"))
    alone = pairs.join(longer, ["x", "y"], "left").where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True)))
    cut = F.struct(_score("x_f", "y_f").alias("score"), F.col("x_f").alias("l"), F.col("y_f").alias("r"))
    twos = alone.join(word("x"), "x").join(word("y"), "y").select(F.col("x_lang").alias("lang"), F.concat_ws(" ", "x_word", "y_word").alias("phrase"), "a", cut.alias("cut"))

    early = F.struct(_score("x_f", "yz_f").alias("score"), F.col("x_f").alias("l"), F.col("yz_f").alias("r"))
    late = F.struct(_score("xy_f", "z_f").alias("score"), F.col("xy_f").alias("l"), F.col("z_f").alias("r"))
    threes = triples.join(word("x"), "x").join(word("y"), "y").join(word("z"), "z").select(
        F.col("x_lang").alias("lang"),
        F.concat_ws(" ", "x_word", "y_word", "z_word").alias("phrase"),
        "a",
        F.when(late["score"] < early["score"], late).otherwise(early).alias("cut"),
    )

    # The best of each part are chosen first, so that one task ranks few phrases of a frequent language.
    found = twos.union(threes).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    order = F.desc("cut.score"), F.desc("a"), "phrase"
    for group in (["lang", "part"], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= most)
    totals = counts.where("size = -1").groupBy("lang").agg(F.sum("f").alias("n"))
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
