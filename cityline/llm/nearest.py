"""Nearest neighbours by cosine, with an inverted file and an adaptive scan of its lists.

Unit vectors are turned by one random rotation, after which every column carries a like share of a distance.
Lists are scanned column block by column block: a candidate whose partial distance is, by a hypothesis test,
too large for the list's best so far is abandoned. Scores of what remains are computed on the original vectors
in double precision.

Vectors that are null, zero or hold a null or non-finite component take no part, nor do vectors of another length
than most. Of equal vectors only as many as a query can return are scanned, those with the smallest ids.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityline.session import work_dir

SAMPLE = 8000
LIST_ROWS = 400
MOST_LISTS = 512
BLOCK_ROWS = 20_000
QUERY_ROWS = 5_000
COLUMNS = 16
STRICTNESS = 3.0


def usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Lists:
    """Rotation and list centres, fitted on a sample, and how many lists a query must visit."""

    def __init__(self, sample: np.ndarray, rows: int, k: int, recall: float):
        chance = np.random.default_rng(5)
        unit = _unit(sample)
        self.rotation = np.linalg.qr(chance.normal(size=(unit.shape[1],) * 2))[0]
        unit = unit @ self.rotation
        n = int(np.clip(min(rows // LIST_ROWS, len(unit) // 16), 1, MOST_LISTS))
        self.centres = unit[chance.choice(len(unit), n, replace=False)]
        for _ in range(12):
            own = (unit @ self.centres.T).argmax(axis=1)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, own, unit)
            size = np.linalg.norm(sums, axis=1, keepdims=True)
            self.centres = np.where(size > 0, sums / np.maximum(size, 1e-12), self.centres)
        own = (unit @ self.centres.T).argmax(axis=1)
        trial = np.arange(min(400, len(unit)))
        near = unit[trial] @ unit.T
        near[trial, trial] = -2
        best = np.argsort(-near, axis=1)[:, :k]
        place = np.argsort(np.argsort(-(unit[trial] @ self.centres.T), axis=1), axis=1)
        self.visits = int(np.quantile(np.take_along_axis(place, own[best], axis=1), recall)) + 1

    def nearest(self, vectors: np.ndarray, visits: int) -> tuple[np.ndarray, np.ndarray]:
        turned = _unit(vectors) @ self.rotation
        return turned, np.argsort(-(turned @ self.centres.T), axis=1, kind="stable")[:, :visits]


def _placed(lists: Lists, visits: int, batches):
    for rows in batches:
        vectors = np.array(rows["vector"].tolist(), float).reshape(len(rows), -1)
        _, near = lists.nearest(vectors, visits)
        yield rows.loc[rows.index.repeat(near.shape[1])].assign(list=near.ravel())


def _scan(lists: Lists, k: int, queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """Each query's ``k`` best of one list: distances grow by blocks of columns, and hopeless candidates drop out."""
    columns = ["query_id", "ids", "score"]
    if queries.empty or held.empty:
        return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "ids": pd.Series(dtype=object), "score": pd.Series(dtype=float)})
    whole, asked = np.array(held["vector"].tolist(), float), np.array(queries["vector"].tolist(), float)
    turned, seeking = _unit(whole) @ lists.rotation, _unit(asked) @ lists.rotation
    norms, width, made = np.sqrt((whole * whole).sum(axis=1)), whole.shape[1], []
    blocks = [np.ascontiguousarray(turned[:, a : a + COLUMNS]) for a in range(0, width, COLUMNS)]
    ids = held["ids"].to_numpy()
    for query, vector, original in zip(queries["query_id"], seeking, asked, strict=True):
        part = ((blocks[0] - vector[:COLUMNS]) ** 2).sum(axis=1)
        alive = np.arange(len(part))
        if len(part) > k:
            first = np.argpartition(part, k - 1)[:k]
            limit = ((turned[first] - vector) ** 2).sum(axis=1).max()
            for number in range(1, len(blocks) + 1):
                seen = min(number * COLUMNS, width)
                slack = 1.0 if seen == width else (1 + STRICTNESS / np.sqrt(seen)) ** 2
                hopeful = part * (width / seen) <= limit * slack + 1e-9
                alive, part = alive[hopeful], part[hopeful]
                if number < len(blocks):
                    part = part + ((blocks[number][alive] - vector[seen : seen + COLUMNS]) ** 2).sum(axis=1)
        score = (whole[alive] * original).sum(axis=1) / (norms[alive] * np.sqrt((original * original).sum()))
        least = [ids[i][0] for i in alive]
        made += [(query, ids[alive[i]], score[i]) for i in np.lexsort((least, -score))[:k]]
    return pd.DataFrame(made, columns=columns)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest others of every row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``vector``. The lists are fitted on ``SAMPLE`` vectors, chosen by a hash of their ids;
    all vectors are listed. ``recall`` is the share of true neighbours, in that sample, that the visited lists must hold.
    """
    spark, base = vectors.sparkSession, work_dir(vectors.sparkSession, "nearest")
    vectors = vectors.where(usable("vector") & F.col("vec_id").isNotNull()).withColumn("asks", F.coalesce(is_query, F.lit(False)))
    lengths = vectors.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("count"), F.count_if("asks").alias("queries"))
    common = lengths.orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], result)
    vectors = vectors.where(F.size("vector") == common["n"]).select("vec_id", F.col("vector").cast("array<double>").alias("vector"), "asks")
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = vectors.select("vec_id", "vector").withColumn("place", place).where(F.col("place") <= k + 1)
    few.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).write.parquet(f"{base}/held")
    held = spark.read.parquet(f"{base}/held")
    sample = held.orderBy(F.xxhash64(held["ids"][0])).limit(SAMPLE).select("vector").toPandas()
    lists = Lists(np.array(sample["vector"].tolist()), common["count"], k, recall)

    asking = vectors.where("asks").groupBy("vector").agg(F.min("vec_id").alias("query_id"))
    queries = asking.mapInPandas(partial(_placed, lists, lists.visits), "vector array<double>, query_id long, list int")
    listed = held.mapInPandas(partial(_placed, lists, 1), "vector array<double>, ids array<long>, list int")
    listed.write.parquet(f"{base}/lists")
    listed = spark.read.parquet(f"{base}/lists")
    listed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts")).write.parquet(f"{base}/sizes")
    listed = listed.join(F.broadcast(spark.read.parquet(f"{base}/sizes")), "list").withColumn("part", F.pmod(F.xxhash64(F.get("ids", F.lit(0))), "parts").cast("int"))
    queries = queries.join(F.broadcast(spark.read.parquet(f"{base}/sizes")), "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def scan(asked: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        return _scan(lists, k + 1, asked, some)

    # Queries, too, are dealt into blocks: every block of them meets every part of the lists that it visits.
    blocks = common["queries"] // QUERY_ROWS + 1
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    listed = listed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    task = ["list", "part", "block"]
    found = queries.groupBy(*task).cogroup(listed.groupBy(*task)).applyInPandas(scan, "query_id long, ids array<long>, score double")
    answers = found.select("query_id", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = answers.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    answers = answers.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))).alias("near"))
    of_vector = asking.join(answers, "query_id").select("vector", "near")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    asked = vectors.where("asks").select(F.col("vec_id").alias("query_id"), "vector").join(of_vector, "vector")
    ranked = asked.select("query_id", F.posexplode(others).alias("rank", "n"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "n.vec_id", (-F.col("n.s")).alias("score"))
