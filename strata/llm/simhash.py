"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has a bit set where over half of the document's shingle hashes
have it.  Around the ring of ``segments`` parts of the fingerprint, two
fingerprints within ``max_bits`` must have a place from which every chain of
consecutive parts differs by no more than its share of ``max_bits``.  The parts
whose share is below one bit must then be equal, so they serve as a join key;
the rest of the chain prunes the candidates before all bits are compared.

Where very many fingerprints share a key (one text in thousands of slightly
different copies), comparing them in pairs would grow with the square of their
number.  There, each fingerprint is filed under itself and everything one bit
away: two fingerprints share such an entry exactly if they are at most two bits
apart.  Both ways find every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.components import connected_components
from strata.session import shared_root

SEGMENTS = 5
CROWD = 64


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        shingles = [joined[i:j] for i, j in zip(starts[:len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1:].tolist(), strict=True)]
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), ">u8", len(shingles))
    counts = np.zeros(64, "i8")
    for part in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[part:part + (1 << 16)].view("u1").reshape(-1, 8), axis=1).sum(0, dtype="i8")
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column (``[A-Z]`` lower-cased, words split at ASCII white space)."""

    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(text, shingle_words) for text in texts], dtype="i8")

    return F.pandas_udf(of_batches, T.LongType())(text)


def _segments(segments: int) -> list[int]:
    """The mask of each part of the ring, as signed numbers."""
    bounds = [64 * i // segments for i in range(segments + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _mask(parts: list[int]) -> int:
    total = 0
    for part in parts:
        total |= part
    return total


def links(prints: DataFrame, max_bits: int = 2, segments: int = SEGMENTS, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` (1 or 2) bits apart.

    ``prints`` holds distinct ``fingerprint`` values.  ``crowd`` only sets which
    keys are compared in pairs.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    parts = _segments(segments)
    equal = sum(1 for length in range(1, segments + 1) if length * max_bits < segments)
    starts = [[parts[(start + i) % segments] for i in range(segments)] for start in range(segments)]
    keys = F.array(*[F.struct(F.lit(start).alias("start"), F.col("fingerprint").bitwiseAND(_mask(chain[:equal])).alias("key"))
                     for start, chain in enumerate(starts)])
    keyed = prints.select("fingerprint", F.inline(keys))
    shared = keyed.groupBy("start", "key").count().where("count > 1")
    keyed = keyed.join(shared, ["start", "key"]).checkpoint()

    few = keyed.where(F.col("count") <= crowd)
    differing = F.col("a").bitwiseXOR(F.col("b"))
    pairs = (few.select("start", "key", F.col("fingerprint").alias("a"))
             .join(few.select("start", "key", F.col("fingerprint").alias("b")), ["start", "key"]).where("a < b"))
    in_budget = F.lit(False)
    for start, chain in enumerate(starts):
        chained = F.col("start") == start
        for length in range(equal + 1, segments):
            chained &= F.bit_count(differing.bitwiseAND(_mask(chain[:length]))) <= length * max_bits // segments
        in_budget |= chained
    near = pairs.where(in_budget).where(F.bit_count(differing) <= max_bits).select("a", "b")

    crowded = keyed.where(F.col("count") > crowd).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(1 << bit if bit < 63 else -(1 << 63)) for bit in range(64)])
    filed = crowded.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("entry"))
    # An entry has 65 fingerprints at most.
    grouped = filed.groupBy("entry").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    if max_bits == 2:
        met = grouped.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a != b")
    else:
        met = grouped.where(F.array_contains("members", F.col("entry"))).select(
            F.col("entry").alias("a"), F.explode("members").alias("b")).where("a != b")
    return near.unionByName(met)


def _grouped(documents: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Every row's ``doc_id``, ``body`` (a hash of the text) and ``fingerprint``; and each fingerprint's ``component``."""
    body = F.xxhash64(F.coalesce("text", F.lit(""))).alias("body")
    stamped = documents.select("doc_id", body, fingerprints(F.col("text"), shingle_words).alias("fingerprint"))
    shared_root(documents.sparkSession)
    stamped = stamped.checkpoint()
    prints = stamped.select("fingerprint").distinct()
    component = connected_components(links(prints, max_bits))
    return stamped, prints.join(component, prints["fingerprint"] == component["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, one row for each row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, null only
    if no document there has an id.  Texts without words (null, empty or blank)
    have fingerprint 0 and link like any other.  Exact copies meet in one
    fingerprint, so they cost no pairs.
    """
    stamped, placed = _grouped(documents, shingle_words, max_bits)
    firsts = stamped.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(placed, "fingerprint")
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = placed.join(smallest, "component").select("fingerprint", "component_id")
    return stamped.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``documents`` for each group of near duplicates: that of the smallest ``doc_id``.

    Columns stay as they are.  Rows without an id come last; among rows that
    share an id, the smallest text hash decides.
    """
    stamped, placed = _grouped(documents, shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "body")).alias("first")
    firsts = (stamped.groupBy("fingerprint").agg(first).join(placed, "fingerprint")
              .groupBy("component").agg(F.min("first").alias("first")).select("first.doc_id", "first.body"))
    packed = documents.select(F.struct("*").alias("row")).select(
        "row", F.col("row.doc_id").alias("doc_id"), F.xxhash64(F.coalesce(F.col("row.text"), F.lit(""))).alias("body"))
    kept = packed.join(firsts, packed["doc_id"].eqNullSafe(firsts["doc_id"]) & (packed["body"] == firsts["body"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "body"]).select("row.*")
