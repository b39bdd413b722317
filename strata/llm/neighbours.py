"""Approximate nearest neighbours with a hash-prefix forest.

Every vector gets a long string of hash bits per tree, one bit for the side of a
random hyperplane through the shard's centre that it lies on; a tree is the
sorted array of these strings.
A query descends to the longest prefix that its own string shares with any in
the array.  It then ascends in all trees at once, one bit at a time, until the
matching ranges hold enough entries.  Vectors that match in many trees, and by
long prefixes, are the candidates; their exact distances decide.

The index is cut into shards of bounded size, each with its own forest, and the
queries into blocks; every block meets every shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 256
BITS = 16
ENTRIES = 16
SHARE = 0.15
SHARD_ROWS = 8192
BLOCK_QUERIES = 4096


def hash_strings(vectors: np.ndarray, trees: int, bits: int, seed: int = 7) -> np.ndarray:
    """A string of ``bits`` bits per tree and vector, as numbers that start with the tree's own."""
    random, places = np.random.default_rng(seed), 1 << np.arange(bits - 1, -1, -1)
    strings = np.empty((trees, len(vectors)), "i4")
    for tree in range(trees):
        strings[tree] = (tree << bits) + (vectors @ random.standard_normal((vectors.shape[1], bits)) > 0) @ places
    return strings


class Forest:
    """Sorted arrays of hash strings over some vectors, one tree after another."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS):
        self.size, self.trees, self.bits = len(vectors), trees, bits
        self.centre = vectors.mean(0)
        strings = hash_strings(vectors - self.centre, trees, bits)
        order = np.argsort(strings, axis=1, kind="stable")
        self.rows = order.astype("i4").ravel()
        self.sorted = np.take_along_axis(strings, order, axis=1).ravel()
        self.lengths = np.ceil(np.log2(np.arange(1 << bits) + 1)).astype("i1")  # of numbers in bits

    def candidates(self, queries: np.ndarray, at_most: int, entries: int = ENTRIES) -> Iterator[np.ndarray]:
        """For each query, the ``at_most`` rows that share the longest prefixes with it in the most trees.

        The ascent ends when the ranges hold ``entries`` times as many entries as there are rows.
        """
        for strings in hash_strings(queries - self.centre, self.trees, self.bits).T:
            for free in range(self.bits + 1):
                prefix = strings >> free
                low, high = np.searchsorted(self.sorted, np.stack([prefix, prefix + 1]) << free)
                if (high - low).sum() >= entries * self.size:
                    break
            sizes = high - low
            at = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
            depth = free + 1 - self.lengths[self.sorted[at] ^ np.repeat(strings, sizes)]
            votes = np.bincount(self.rows[at], depth, self.size)
            yield np.argpartition(-votes, at_most - 1)[:at_most]


def _search(k: int, share: float):
    def of_group(_, index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query": [], "row": [], "distance": []})
        if index.empty or asked.empty:
            return empty
        vectors, queries = np.stack(index["vector"]), np.stack(asked["vector"])
        rows, out = index["row"].to_numpy(), []
        for name, query, found in zip(asked["row"], queries, Forest(vectors).candidates(
                queries, min(len(vectors), max(4 * k, int(share * len(vectors))))), strict=True):
            distance = np.sqrt(((vectors[found] - query) ** 2).sum(1))
            best = np.lexsort((rows[found], distance))[:k]
            out.append(pd.DataFrame({"query": name, "row": rows[found][best], "distance": distance[best]}))
        return pd.concat(out)

    return of_group


def nearest(vectors: DataFrame, every: int = 100, k: int = 10, share: float = SHARE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` nearest found for each query.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; candidates
    are all rows but the query's own.  ``score`` is the Euclidean distance in
    double precision, ties going to the smaller ``vec_id``.  Rows whose vector is
    null, empty, zero, or holds null or non-finite values take no part, nor do
    rows without an id; vectors are compared with those of their own length.
    Rows that repeat an id with the same vector count once.  Equal vectors are
    indexed once, with their ``k`` + 1 smallest ids.

    Each shard looks at ``share`` of its vectors for a query.
    """
    spark = vectors.sparkSession
    clean = vectors.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    asked = clean.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "vector")

    # Ranks under a limit are cut before the shuffle, however common a vector is.
    ranked = clean.distinct().withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id")))
    ids = ranked.where(F.col("copy") <= k + 1).groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    distinct = ids.select(F.get("ids", F.lit(0)).alias("row"), "vector", "ids").checkpoint()
    searched = asked.join(distinct.select("vector", "row"), "vector").select("query_id", "row")
    queries = searched.select("row").distinct().join(distinct.select("row", "vector"), "row")

    shards = -(-distinct.count() // SHARD_ROWS)
    blocks = -(-queries.count() // BLOCK_QUERIES)
    spread = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "row"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    width, group = F.size("vector").alias("width"), ("shard", "block", "width")
    index = distinct.select("row", "vector", width, spread(max(shards, 1), 0).alias("shard"), all_of(max(blocks, 1)).alias("block"))
    wanted = queries.select("row", "vector", width, spread(max(blocks, 1), 1).alias("block"), all_of(max(shards, 1)).alias("shard")).toDF(
        "row", "vector", "width", "block", "shard")
    found = index.groupBy(*group).cogroup(wanted.groupBy(*group)).applyInPandas(
        _search(k + 1, share), "query bigint, row bigint, distance double")

    # Only the nearest k + 1 vectors of all shards become rows again, and each query leaves out its own.
    nearest_first = Window.partitionBy("query").orderBy("distance", "row")
    found = found.withColumn("place", F.row_number().over(nearest_first)).where(F.col("place") <= k + 1)
    near = (searched.join(found, searched["row"] == found["query"]).select("query_id", found["row"], "distance")
            .join(distinct.select("row", "ids"), "row").select("query_id", "distance", F.explode("ids").alias("vec_id"))
            .where("vec_id != query_id"))
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("distance").alias("score")))
