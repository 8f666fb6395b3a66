"""Approximate nearest neighbours with learned partitions.

The neighbour graph of a sample is cut into parts of equal size that split few neighbours.  A small
classifier learns which part a vector belongs to; it places every vector, and sends a query to its
most probable parts, where all vectors are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.llm.staging import staged

SAMPLE_ROWS = 4096  # most vectors to learn the parts from
PARTS = 16  # a power of two
SAMPLE_RECALL = 0.97  # share of the sample's neighbours that the parts searched must hold
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 2_000  # vectors and queries compared in one task


def balanced_parts(near: np.ndarray, parts: int) -> np.ndarray:
    """Part of every node of a graph given by ``near``, the neighbours of each node.

    The nodes are halved along the slowest-mixing direction of a walk on the graph, then each half again.
    """
    n = len(near)
    where = np.zeros(n, dtype=np.int64)
    random = np.random.default_rng(3)
    count = 1
    while count < parts:
        halves = np.zeros(n, dtype=np.int64)
        for part in range(count):
            nodes = np.flatnonzero(where == part)
            inside = np.full(n, -1)
            inside[nodes] = np.arange(len(nodes))
            links = inside[near[nodes]]
            source, target = np.nonzero(links >= 0)[0], links[links >= 0]
            degree = np.bincount(source, minlength=len(nodes)) + np.bincount(target, minlength=len(nodes)) + 1.0
            value = random.normal(size=len(nodes))
            for _ in range(60):
                value -= (value * degree).sum() / degree.sum()
                value = (value + np.bincount(source, value[target], len(nodes))
                         + np.bincount(target, value[source], len(nodes))) / degree + value
                value /= np.linalg.norm(value) or 1.0
            halves[nodes[np.argsort(value, kind="stable")[len(nodes) // 2:]]] = 1
        where, count = 2 * where + halves, 2 * count
    return where


class Router:
    """Learned parts: linear scores of a unit vector for each part, and how many parts a query needs."""

    def __init__(self, sample: np.ndarray, k: int, parts: int = PARTS, recall: float = SAMPLE_RECALL) -> None:
        sample = np.unique(sample / np.linalg.norm(sample, axis=1, keepdims=True), axis=0)
        parts = parts if len(sample) >= 20 * parts else 1
        self.weights, self.base, self.searched = np.zeros((sample.shape[1], parts)), np.zeros(parts), 1
        if parts == 1:
            return
        alike = sample @ sample.T
        np.fill_diagonal(alike, -2)
        near = np.argpartition(-alike, 2 * k, axis=1)[:, :2 * k]
        where = balanced_parts(near, parts)
        wanted = np.eye(parts)[where]
        for step in range(300):
            scores = 8 * (sample @ self.weights + self.base)
            chance = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = chance / chance.sum(axis=1, keepdims=True) - wanted
            self.weights -= 8 * sample.T @ error / len(sample)
            self.base -= error.mean(axis=0)
        ranks = self.ranked(sample)
        place = np.argsort(ranks, axis=1)  # place of each part in a query's order
        nearest = np.take_along_axis(near, np.argsort(-np.take_along_axis(alike, near, 1), 1)[:, :k], 1)
        needed = place[np.arange(len(sample))[:, None], ranks[nearest, 0]]
        self.searched = int(np.quantile(needed, recall, method="higher")) + 1

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, most probable first."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.argsort(-(unit @ self.weights + self.base), axis=1, kind="stable")


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows nearest to each query by exact cosine, ties to the smaller id."""
    out: list[tuple[int, int, float]] = []
    if len(queries) and len(rows):
        rows = rows.sort_values("vec_id", kind="stable")
        ids = rows["vec_id"].to_numpy()
        vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        for query, vector in zip(queries["vec_id"], queries["embedding"]):
            vector = np.asarray(vector, dtype=np.float64)
            norm = np.sqrt((vector * vector).sum())
            rough = (vectors @ vector) / (norms * norm)
            rough[ids == query] = -2
            least = np.partition(rough, -k)[-k] if len(rough) > k else -1.5
            while True:
                at = np.flatnonzero((rough >= least - 1e-9) & (rough > -1.5))
                exact = (vectors[at] * vector).sum(axis=1) / (norms[at] * norm)
                order = np.lexsort((ids[at], -exact))
                _, first = np.unique(ids[at][order], return_index=True)  # a repeated id counts once
                if len(first) >= k or len(at) == (rough > -1.5).sum():
                    break
                least -= 0.1
            out.extend((query, int(ids[at][order[i]]), float(exact[order[i]])) for i in np.sort(first)[:k])
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows found for every query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.  All other rows are
    candidates.  Nearness is the cosine in double precision, ties go to the smaller id.  The number of parts
    searched is set so that they hold 97% of the sample's true neighbours.

    Vectors that are NULL, all zero, hold a NULL or non-finite number, or differ in length from most take no
    part, nor do rows without an id.  A repeated id counts once, by its nearest vector.  With fewer than ``k``
    candidates, all are returned; an empty table gives no rows.  Other columns are ignored.
    """
    usable = vectors.where("vec_id is not null and embedding is not null and size(embedding) > 0").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    most = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("embedding") == (most["n"] if most else 0))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toPandas()
    router = Router(np.stack(sample["embedding"].to_numpy()) if len(sample) else np.ones((1, 1)), k)
    searched = router.searched

    @F.pandas_udf("array<int>")
    def parts(embeddings: pd.Series) -> pd.Series:
        if not len(embeddings):
            return pd.Series([], dtype=object)
        return pd.Series(list(router.ranked(np.stack(embeddings.to_numpy()))[:, :searched].astype(np.int32)), dtype=object)

    placed = staged(usable.withColumn("parts", parts("embedding")), "placed")
    own = F.element_at("parts", 1)
    sizes = placed.groupBy(own.alias("part")).agg(F.ceil(F.count("*") / F.lit(BLOCK_ROWS)).cast("int").alias("blocks"))
    query_blocks = max(1, -(-placed.where(is_query).count() // BLOCK_QUERIES))
    sizes = F.broadcast(sizes)  # one row per part

    rows = placed.withColumn("part", own).join(sizes, "part").select(
        "part", F.expr("pmod(xxhash64(vec_id), blocks)").alias("block"), F.col("vec_id").alias("vec_id"),
        F.col("embedding").alias("embedding"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("turn"))
    queries = placed.where(is_query).groupBy("vec_id").agg(F.min(F.struct("embedding", "parts")).alias("q")).select(
        "vec_id", "q.*").select("vec_id", "embedding", F.explode("parts").alias("part"),
        F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("turn")).join(sizes, "part").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)))
    keys = ["part", "block", "turn"]
    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(
        lambda q, r: _nearest(q, r, k), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest neighbours of every 50th embedding among all."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
