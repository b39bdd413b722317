"""Mixing sources to target weights.

Each source's words form one stream, packed into blocks of fixed length.  The
mix is drawn shard by shard: a multinomial draw says how many blocks of each
source a shard takes, and a pseudorandom permutation of the source's block
numbers says which.  Every block is thus taken about equally often, and a plan
of a few numbers per block decides everything before a text is moved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.running import running_aggregate

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 128
SHARD_BLOCKS = 1 << 18


def source_targets(sizes: dict[str | None, int], share: float = 1.5, most: float = 2.0, weights=WEIGHTS) -> dict[str | None, float]:
    """How many words each source gives, by code point order of names, null last.

    The weights repeat over the sources and share ``share`` times all words.  A
    source gives at most ``most`` times its size; what it can't give is shared
    again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, open_, targets = share * sum(sizes.values()), list(order), {}
    while open_:
        rest = total - sum(targets.values())
        scale = rest / sum(weight[s] for s in open_)
        full = [s for s in open_ if scale * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: scale * weight[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        open_ = [s for s in open_ if s not in full]
    return targets


def draw_counts(quotas: list[int], shard_blocks: int, seed: int) -> Iterator[tuple[int, list[int]]]:
    """For each output shard, how many blocks it takes of each source.

    Multinomial draws by what is left of the quotas; draws beyond a quota are
    drawn again among the others, so that all shards together meet the quotas.
    """
    left, shard = np.array(quotas, "i8"), 0
    while (rest := int(left.sum())) > 0:
        random, counts, slots = np.random.default_rng([seed, shard]), np.zeros(len(left), "i8"), min(shard_blocks, rest)
        while slots > 0:
            free = left - counts
            counts += np.minimum(random.multinomial(slots, free / free.sum()), free)
            slots = min(shard_blocks, rest) - int(counts.sum())
        left -= counts
        yield shard, counts.tolist()
        shard += 1


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """The place of each ``index`` in a pseudorandom permutation of ``range(size)`` chosen by ``seed``.

    A Feistel network permutes the next power of four; what falls outside the
    range is sent through again until it falls inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype("u8")
    mask, out, todo = (np.uint64(1) << half) - np.uint64(1), index.astype("u8"), np.arange(len(index))
    while len(todo):
        h, m, s = half[todo], mask[todo], seed[todo].astype("u8")
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            mixed = (right + s * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype("u8")]
    return out.astype("i8")


def _block_of(slot: Column, blocks: Column, source: Column, seed: int) -> Column:
    """The block that a source's ``slot``-th draw takes: one permutation after another."""

    def of_batch(slots: pd.Series, sizes: pd.Series, sources: pd.Series) -> pd.Series:
        slots, sizes = slots.to_numpy(), sizes.to_numpy()
        with np.errstate(over="ignore"):
            return pd.Series(permuted(slots % sizes, sizes, (sources.to_numpy() * 1009 + slots // sizes) * 7919 + seed))

    return F.pandas_udf(of_batch, "bigint")(slot, blocks, source)


def plan(documents: DataFrame, seed: int = 1, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """What the mix takes of each row: ``doc_id``, ``body``, ``size``, ``source_size``, ``target`` and ``parts``.

    ``parts`` lists word ranges ``first``, ``last`` (exclusive) with the ``times``
    each is taken, 0 to 2; a text without words has none.  ``body`` is a hash of
    the text.  One row per source comes to the driver.  An empty table gives an
    empty plan.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    sized = documents.select("doc_id", "source", F.xxhash64(text).alias("body"),
                             F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).cast("bigint").alias("size"))
    ended = running_aggregate(sized, ["source"], ["doc_id", "body"], "size", "end")
    ended = ended.withColumn("place", F.monotonically_increasing_id()).checkpoint()  # repeated rows without words differ in nothing else
    sizes = {row["source"]: row["size"] for row in ended.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    blocks = [math.ceil(sizes[s] / block_words) for s in names]
    quotas = [min(2 * n, round(targets[s] / sizes[s] * n)) if n else 0 for s, n in zip(names, blocks, strict=True)]
    about = spark.createDataFrame([(i, s, sizes[s], float(targets[s])) for i, s in enumerate(names)],
                                  "number int, name string, source_size bigint, target double")
    rows = ended.join(F.broadcast(about), ended["source"].eqNullSafe(about["name"])).drop("name", "source")

    first, drawn = [0] * len(names), []
    for shard, counts in draw_counts(quotas, shard_blocks, seed):
        drawn += [(shard, i, blocks[i], first[i], n) for i, n in enumerate(counts) if n]
        first = [a + b for a, b in zip(first, counts, strict=True)]
    draws = spark.createDataFrame(drawn, "shard int, number int, blocks bigint, first bigint, n bigint")
    slots = draws.select("number", "blocks", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("slot"))
    taken = (slots.select("number", _block_of(F.col("slot"), F.col("blocks"), F.col("number"), seed).alias("block"))
             .groupBy("number", "block").agg(F.count("*").alias("times")))

    start = F.col("end") - F.col("size")
    covered = F.when(F.col("size") > 0, F.sequence(F.floor(start / block_words), F.floor((F.col("end") - 1) / block_words)))
    first_word = F.greatest(F.col("block") * block_words - start, F.lit(0)).alias("first")
    last_word = F.least((F.col("block") + 1) * block_words - start, F.col("size")).alias("last")
    pieces = rows.select("*", F.explode_outer(covered).alias("block")).select("*", first_word, last_word)
    part = F.when(F.col("times") > 0, F.struct("first", "last", "times"))
    return (pieces.join(taken, ["number", "block"], "left")
            .groupBy("place", "doc_id", "body", "number", "end", "size", "source_size", "target")
            .agg(F.array_sort(F.collect_list(part)).alias("parts")).drop("place"))


def taken_words(parts: str = "parts") -> Column:
    """How many words a row gives, repeats counted."""
    return F.aggregate(parts, F.lit(0).cast("bigint"), lambda n, p: n + (p["last"] - p["first"]) * p["times"])


def mix(documents: DataFrame, seed: int = 1, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``documents`` with each text made up of the words that the mix takes of it.

    A text taken once in whole stays as it is.  Words taken twice follow on a
    new line; rows of which nothing is taken go.  Other columns stay, but for
    ``n_chars``, which is the new length.
    """
    planned = plan(documents, seed, block_words).where(F.size("parts") > 0)
    planned = planned.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id", "body").orderBy("number", "end")))
    packed = documents.select(F.struct("*").alias("row"), F.col("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("body"))
    packed = packed.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id", "body").orderBy(F.col("row.source").asc_nulls_last())))
    planned = planned.select(F.col("doc_id").alias("of_doc"), F.col("body").alias("of_body"), F.col("copy").alias("of_copy"), "size", "parts")
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("body") == F.col("of_body")) & (F.col("copy") == F.col("of_copy"))
    joined = packed.join(planned, same).select("row", "size", "parts")
    words = F.regexp_extract_all("row.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))

    def turn(words: Column, times: int) -> Column:
        ranges = F.filter("parts", lambda p: p["times"] >= times)
        return F.array_join(F.flatten(F.transform(ranges, lambda p: F.slice(words, (p["first"] + 1).cast("int"), (p["last"] - p["first"]).cast("int")))), "")

    whole = (taken_words() == F.col("size")) & F.forall("parts", lambda p: p["times"] == 1)
    both = F.get(F.transform(F.array(words), lambda w: F.concat_ws("\n", turn(w, 1), F.nullif(turn(w, 2), F.lit("")))), F.lit(0))
    text = F.when(whole, F.col("row.text")).otherwise(both)
    return joined.select("row", text.alias("text")).select(*[
        {"text": F.col("text"), "n_chars": F.length("text").cast(field.dataType)}.get(field.name, F.col("row")[field.name]).alias(field.name)
        for field in documents.schema])
