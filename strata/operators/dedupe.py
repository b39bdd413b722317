"""Keeping one row per key.

``latest_per_key`` ranks rows within each key with ``row_number`` and keeps
the first.  Spark plans this with a partial group limit before the shuffle,
so every map task already keeps a single row per key: a key repeated in a
third of all rows still ships only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (exact copies count once)."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def first_per_key_by_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         values: Sequence[str]) -> DataFrame:
    """One row per key with ``values`` from the row that is greatest by ``order``.

    A hash aggregate with map-side combine: cheaper than ranking when only a
    few columns are needed.
    """
    best = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*")


def prevailing_values(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per key with its number of ``rows`` and each column's most frequent value.

    Nulls don't count as values; of equally frequent ones the smallest wins.
    Values are counted before a key's rows meet, so a very common key costs
    no more than its number of different values.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("_column"), F.col(c).alias("_value")) for i, c in enumerate(columns)])
    counts = df.select(key, F.inline(pairs)).groupBy(key, "_column", "_value").agg(F.count(F.lit(1)).alias("_n"))
    rank = F.struct(-F.col("_n"), F.col("_value"))
    best = [F.min_by("_value", F.when((F.col("_column") == i) & F.col("_value").isNotNull(), rank)).alias(c)
            for i, c in enumerate(columns)]
    return counts.groupBy(key).agg(*best, F.sum(F.when(F.col("_column") == 0, F.col("_n"))).alias("rows"))
