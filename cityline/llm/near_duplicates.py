"""Near-duplicate documents by b-bit MinHash.

1. Each text becomes the set of its word shingles. Texts with equal sets are one class from
   here on, so a text copied a million times costs as much as one.
2. Minima of ``BANDS * ROWS`` hash functions give band keys; classes that share a key are
   candidates. Of every minimum only the low ``BITS`` bits are kept, packed into one string.
3. Inside a bucket, similarity is estimated by counting equal packed bytes, corrected for the
   chance that two different minima have equal low bits. Pairs that the estimate rules out,
   with a margin of five standard errors, go no further.
4. The remaining candidates form clusters. A cluster's full shingle sets are compared exactly
   through an inverted index, and only links that hold are kept.

Large buckets and clusters are dealt over many tasks as pairs of blocks, so no task gets an
unbounded group and no pair is lost. A task returns at most one link a member, never all pairs.

Texts without words are linked with nothing. A document's component is the smallest
``doc_id`` that it reaches. Repeated rows are copies of each other. A row without an id takes the
component of its copies and does not stand for it. Of pairs right at 80%, about 1 in 38,000
shares no band and is missed; pairs above that are missed less often still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityline.llm.batches import send_few_rows
from cityline.llm.components import connected_components
from cityline.llm.shingles import mix, shingle_sets
from cityline.session import work_dir

BANDS, ROWS, BITS = 20, 4, 8
HASHES = BANDS * ROWS
BLOCK = 3000
BROADCAST_ROWS = 2_000_000  # ids and cluster numbers of so many rows take some 50 MB
_KEYS = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)


def _signed(hashes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Packed low bits of the minima, and the band keys."""
    minima = np.full(HASHES, 2**64 - 1, np.uint64)
    for start in range(0, hashes.size, 1024):
        np.minimum(minima, (hashes[start : start + 1024] * _KEYS[:, None]).min(axis=1), out=minima)
    keys = np.zeros(BANDS, np.uint64)
    for row in minima.reshape(BANDS, ROWS).T:
        keys = mix(keys + row)
    return mix(minima).astype(np.uint8).tobytes(), keys.view(np.int64)


def _describe(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = []
            for own in shingle_sets(rows["text"], words):
                sums = (int(own.sum()), int(mix(own).sum()))
                made.append((own.size, "%016x%016x" % sums, *(_signed(own) if own.size else (None, None))))
            yield pd.DataFrame(made, columns=["n_shingles", "print", "bits", "keys"]).assign(doc_id=rows["doc_id"].to_numpy())

    return run


def _dealt(members: DataFrame, group: list[str], rows: int, at: str) -> DataFrame:
    """Members of groups of two and more, with ``task`` for each comparison they take part in and ``share`` for where it runs.

    A group of up to ``BLOCK`` members is one task; a larger one has a task for each pair of its
    blocks. Tasks are gathered into shares of about ``rows`` members.
    """
    members.groupBy(*group).agg(F.count("*").alias("size")).where("size > 1").write.parquet(at)
    sizes = members.sparkSession.read.parquet(at)
    shares = (sizes.agg(F.sum("size")).first()[0] or 0) // rows + 1
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64(*group, F.least("block", other), F.greatest("block", other)),
    )
    dealt = members.join(sizes, group).withColumn("parts", F.ceil(F.col("size") / BLOCK).cast("int"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), "parts").cast("int")).withColumn("task", F.explode(pairs))
    return dealt.withColumn("share", F.pmod("task", F.lit(shares))).drop("size", "parts", "block", *group)


def _estimated(least: float):
    """Links between members of a bucket that may be similar enough, as a tree for each connected part of it."""
    chance = 2.0**-BITS
    margin = 5 * np.sqrt(least * (1 - least) / HASHES)
    equal = HASHES * (chance + (1 - chance) * max(0.0, least - margin))

    def run(share: pd.DataFrame) -> pd.DataFrame:
        share = share.sort_values(["task", "node"])
        nodes, tasks = share["node"].to_numpy(), share["task"].to_numpy()
        bits = np.frombuffer(b"".join(share["bits"]), np.uint8).reshape(len(nodes), HASHES)
        starts = np.flatnonzero(np.concatenate(([True], tasks[1:] != tasks[:-1])))
        ends = np.append(starts[1:], len(nodes))
        leader = np.repeat(starts, ends - starts)
        near = (bits == bits[leader]).sum(axis=1) >= equal
        made = [np.column_stack((nodes[near], nodes[leader[near]]))]
        for start in np.unique(leader[~near]):  # buckets that hold more than their first member's neighbours
            own = np.arange(start, ends[np.searchsorted(starts, start)])
            reached, left = own[near[own]][1:], own[~near[own]]
            while left.size:  # each member is reached once, and compared with those not reached before it
                if not reached.size:
                    reached, left = left[:1], left[1:]
                like = (bits[left] == bits[reached[0]]).sum(axis=1) >= equal
                made.append(np.column_stack((nodes[left[like]], np.full(like.sum(), nodes[reached[0]]))))
                reached, left = np.concatenate((reached[1:], left[like])), left[~like]
        links = np.concatenate(made)
        return pd.DataFrame(links[links[:, 0] != links[:, 1]], columns=["a", "b"]).drop_duplicates()

    return run


def _exact(percent: int):
    """Links of clusters whose full sets are similar enough, as a tree for each connected part."""

    def run(share: pd.DataFrame) -> pd.DataFrame:
        nodes = share["node"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in share["shingles"]]
        sizes = np.array([s.size for s in sets])
        owners = np.repeat(np.arange(len(sets)), sizes)
        shingles, first, inverse = np.unique(np.concatenate(sets), return_index=True, return_inverse=True)
        order = np.argsort(inverse, kind="stable")
        owners, bounds = owners[order], np.searchsorted(inverse[order], np.arange(shingles.size + 1))
        own = np.split(inverse, np.cumsum(sizes)[:-1])
        open_, made = np.ones(len(sets), bool), []
        for start in range(len(sets)):
            queue = [start] if open_[start] else []
            open_[start] = False
            while queue:
                i = queue.pop()
                lists = [owners[bounds[k] : bounds[k + 1]] for k in own[i]]
                common = np.bincount(np.concatenate(lists), minlength=len(sets))
                linked = np.flatnonzero(open_ & (100 * common >= percent * (sizes + sizes[i] - common)))
                open_[linked] = False
                made += [(nodes[i], nodes[j]) for j in linked]
                queue += linked.tolist()
        return pd.DataFrame(made, columns=["a", "b"], dtype="int64")

    return run


def _stored(frame: DataFrame, folder: str) -> DataFrame:
    """Written and read again, to be broadcast in joins while it has few enough rows, so that whole texts stay where they are."""
    frame.write.parquet(folder)
    frame = frame.sparkSession.read.parquet(folder)
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (the document stands for its component) for every row.

    Two documents are linked when 100 * shared shingles >= ``percent`` * all shingles of both.
    """
    spark, base = docs.sparkSession, work_dir(docs.sparkSession, "near-duplicates")
    send_few_rows(spark)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    made = "n_shingles long, print string, bits binary, keys array<long>, doc_id long"
    texts.mapInPandas(_describe(words), made).write.parquet(f"{base}/texts")
    described = spark.read.parquet(f"{base}/texts")
    filled = described.where("n_shingles > 0 and doc_id is not null")
    filled.groupBy("print", "n_shingles").agg(F.min("doc_id").alias("node")).write.parquet(f"{base}/classes")
    classes = spark.read.parquet(f"{base}/classes")

    signatures = filled.select(F.col("doc_id").alias("node"), "bits", "keys").join(classes.select("node"), "node", "left_semi")
    keys = signatures.select("node", F.posexplode("keys").alias("band", "key"))
    buckets = _dealt(keys, ["band", "key"], 50_000, f"{base}/buckets").join(signatures.select("node", "bits"), "node")
    maybe = buckets.groupBy("share").applyInPandas(_estimated(percent / 100), "a long, b long")
    clusters = _stored(connected_components(maybe), f"{base}/candidates")

    def read_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [own.tobytes() for own in shingle_sets(rows["text"], words)]
            yield pd.DataFrame({"node": rows["node"], "component": rows["component"], "shingles": sets})

    texts = texts.withColumnRenamed("doc_id", "node").join(clusters, "node")
    full = texts.select("node", "component", "text").mapInPandas(read_sets, "node long, component long, shingles binary")
    full.write.parquet(f"{base}/clusters")
    clusters = _dealt(spark.read.parquet(f"{base}/clusters"), ["component"], BLOCK, f"{base}/sizes")
    links = clusters.groupBy("share").applyInPandas(_exact(percent), "a long, b long")
    linked = connected_components(links)

    of_class = classes.join(linked, "node", "left").select("print", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    labelled = described.select("doc_id", "n_shingles", "print").join(of_class, ["print", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates, with its own columns; repeated rows and rows without an id are rows like any other."""
    spark, base = docs.sparkSession, work_dir(docs.sparkSession, "distinct-documents")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("key")).write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    labels = near_duplicates(rows.select(F.col("key").alias("doc_id"), "doc.text"), words, percent)
    dropped = _stored(labels.where(~F.col("kept")).select(F.col("doc_id").alias("key")), f"{base}/dropped")
    return rows.join(dropped, "key", "left_anti").select("doc.*")
