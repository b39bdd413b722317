"""Collocations: short phrases whose words belong together.

A first pass for each phrase length hashes every phrase with prefix
polynomials over its words' values, and a shuffle adds up the occurrences of
each fingerprint.  A phrase can only be frequent if both phrases one word
shorter in it are, so a pass leaves out what the one before has ruled out.  A
last pass goes back to the texts: within a task, equal fingerprints are told
apart by their words, each different phrase is cut out at one occurrence, and
phrases are counted by their text.  Colliding fingerprints therefore cost a few
rows, never a wrong count, and only likely phrases ever become strings.

The frequent fingerprints reach the tasks as a bitmap of fixed size.  The more
of them there are, the less it rules out; results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.session import shared_root

FILTER_BITS = 27
# Passes count by this much of a fingerprint: enough to rule phrases out, and less to shuffle than all of it.
COUNTED_BITS = 40
RANK_PARTS = 64
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CHUNK_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15
# A value for each byte.
LETTERS = np.array([xxh64_intdigest(bytes([byte])) for byte in range(256)], "u8")
# Every byte as it counts: A-Z in lower case, the marks that end a piece as a line feed, tabs as spaces.
PIECE_MARKS = b".,;:!?\n\x0b\x0c\r"
READ_AS = bytes.maketrans(bytes(range(65, 91)) + PIECE_MARKS + b"\t", bytes(range(97, 123)) + b"\n" * len(PIECE_MARKS) + b" ")


class Chunk:
    """The words of some texts as numbers, with fingerprints of the phrases that start at each."""

    def __init__(self, texts: list[str | None], langs: list[str | None]):
        lang_of, langs = pd.factorize(np.array(["und" if lang is None else lang for lang in langs], dtype=object))
        self.langs = langs.tolist()
        encoded = [(text or "").encode() for text in texts]
        data = b"\n".join(encoded).translate(READ_AS)
        self.data = data
        signs = np.frombuffer(data, "u1")
        in_word = np.concatenate(([False], (signs != 32) & (signs != 10), [False]))
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(signs == 10)[starts]
        text_ends = np.cumsum([len(text) + 1 for text in encoded])
        self.lang = lang_of[np.searchsorted(text_ends, starts, "right")]

        powers, self.inverse = _powers(BASE, len(signs)), _powers(pow(BASE, -1, 1 << 64), len(signs))
        spelt = _prefixes(LETTERS[signs] * powers)
        values = _mixed((spelt[ends] - spelt[starts]) * self.inverse[starts])
        self.prefix = _prefixes(values * powers[:len(values)])
        self.seeds = np.array([xxh64_intdigest(lang, 1) for lang in self.langs], "u8")[self.lang]

    @cached_property
    def spelling(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, and the words by number."""
        return pd.factorize(np.array(self.data.split(), dtype=object))

    def places(self, size: int) -> np.ndarray:
        """Where phrases of ``size`` words start: all of their words lie in one piece."""
        last = len(self.piece) - size + 1
        return np.flatnonzero(self.piece[:max(last, 0)] == self.piece[size - 1:])

    def fingerprints(self, at: np.ndarray, size: int) -> np.ndarray:
        return _mixed((self.prefix[at + size] - self.prefix[at]) * self.inverse[at] ^ self.seeds[at])

    def counted(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """One place of each different phrase among those at ``at``, and how often it stands there."""
        words, distinct = self.spelling
        key = self.lang[at] * len(distinct) + words[at]
        for i in range(1, size):
            key = np.unique(key, return_inverse=True)[1] * len(distinct) + words[at + i]
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        return at[first], counts


def _prefixes(terms: np.ndarray) -> np.ndarray:
    """The sums of the first terms, from none on, modulo 2**64."""
    return np.concatenate((np.zeros(1, "u8"), np.cumsum(terms, dtype="u8")))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def _powers(base: int, count: int) -> np.ndarray:
    """The powers of ``base`` from 0 on, modulo 2**64."""
    out = np.full(count, base, "u8")
    out[:1] = 1
    return np.cumprod(out, dtype="u8")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """The rows of Arrow batches in portions of about ``CHUNK_BYTES``; a longer text is one portion."""
    texts, langs, held = [], [], 0
    for batch in batches:
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            texts.append(text)
            langs.append(lang)
            held += len(text or "") + 1
            if held >= CHUNK_BYTES:
                yield Chunk(texts, langs)
                texts, langs, held = [], [], 0
    if texts:
        yield Chunk(texts, langs)


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of actions in here go when the action ends, not when the driver next collects its garbage."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def _bitmap(fingerprints: DataFrame, bits: int) -> bytes:
    """A bitmap of 2**bits bits that the last bits of ``fingerprints`` set, at least 15 of them."""
    place = F.col("fingerprint").bitwiseAND((1 << bits) - 1) + 1
    parts = fingerprints.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    data = bytearray(1 << bits - 3)
    # A part for every 4 KB of the bitmap, however many fingerprints there are.
    for part, found in parts.collect():
        data[(part - 1) * len(found):part * len(found)] = found
    return bytes(data)


def _in_bitmap(fingerprints: np.ndarray, bitmap: bytes) -> np.ndarray:
    at = fingerprints & np.uint64(8 * len(bitmap) - 1)
    return np.frombuffer(bitmap, "u1")[at >> np.uint64(3)] >> (at & np.uint64(7)).astype("u1") & 1 > 0


def _likely_places(chunk: Chunk, size: int, shared) -> np.ndarray:
    """Phrases of ``size`` words whose two parts of one word less may be frequent."""
    at = chunk.places(size)
    if size > 1:
        known = _in_bitmap(chunk.fingerprints(np.arange(max(len(chunk.piece) - size + 2, 0)), size - 1), shared[size - 1].value)
        at = at[known[at] & known[at + 1]]
    return at


def frequent_phrases(documents: DataFrame, longest: int = 4, least: int = 30, bits: int = FILTER_BITS) -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and ``a`` (occurrences) of every phrase found ``least`` times or more in a language.

    A row with an empty ``phrase`` gives the number of all words of the language.
    ``bits`` sets the size of the bitmaps and never changes the result.
    """
    context = documents.sparkSession.sparkContext
    rows = documents.select("text", "lang")
    shared = {}
    for size in range(1, longest + 1):

        def hashed(batches, size=size, shared=dict(shared)):
            for chunk in _chunks(batches):
                hashes = chunk.fingerprints(_likely_places(chunk, size, shared), size) & np.uint64((1 << COUNTED_BITS) - 1)
                found, counts = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view("i8")), pa.array(counts)], ["fingerprint", "n"])

        counts = rows.mapInArrow(hashed, "fingerprint bigint, n bigint").groupBy("fingerprint").agg(F.sum("n").alias("n"))
        shared[size] = context.broadcast(_bitmap(counts.where(F.col("n") >= least), bits))

    def cut_out(batches):
        for chunk in _chunks(batches):
            words, distinct = chunk.spelling
            langs, phrases, sizes = list(chunk.langs), [""] * len(chunk.langs), [0] * len(chunk.langs)
            totals = np.bincount(chunk.lang, minlength=len(langs)).tolist()
            for size in range(1, longest + 1):
                at = chunk.places(size)
                at, counts = chunk.counted(at[_in_bitmap(chunk.fingerprints(at, size), shared[size].value)], size)
                langs += [chunk.langs[lang] for lang in chunk.lang[at].tolist()]
                phrases += [b" ".join(phrase).decode() for phrase in zip(*[distinct[words[at + i]] for i in range(size)], strict=True)]
                sizes += [size] * len(at)
                totals += counts.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(langs, "string"), pa.array(phrases, "string"), pa.array(sizes, "int32"), pa.array(totals, "int64")],
                                             ["lang", "phrase", "n_words", "a"])

    counted = rows.mapInArrow(cut_out, "lang string, phrase string, n_words int, a bigint")
    return counted.groupBy("lang", "phrase", "n_words").agg(F.sum("a").alias("a")).where((F.col("a") >= least) | (F.col("n_words") == 0))


def _joined(words: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(documents: DataFrame, top: int = 2000, longest: int = 4, least: int = 30, covered_percent: int = 80, bits: int = FILTER_BITS) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, best first.

    A phrase is as good as its weakest cut: twice its occurrences ``a`` against
    those of the two parts, ``l`` and ``r``, in millionths.  Phrases that mostly
    stand inside one longer phrase (``covered_percent``) are left out for it.
    Texts lose the case of A-Z; phrases don't reach across punctuation or lines.
    A null text is empty, a null language ``und``; repeated rows count each, and
    an empty table gives an empty result.  ``n`` is the number of all words of
    the language.
    """
    shared_root(documents.sparkSession)
    with _shuffles_freed(documents.sparkSession):
        phrases = frequent_phrases(documents, longest, least, bits).checkpoint()
    words = F.split("phrase", " ")
    candidates = phrases.where("n_words > 1").select("lang", "phrase", "n_words", "a", words.alias("words"))
    cuts = candidates.select("lang", "phrase", "a", "words", "n_words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined(F.col("words"), 1, F.col("k")).alias("first"),
        _joined(F.col("words"), F.col("k") + 1, F.col("n_words") - F.col("k")).alias("rest"))
    part = lambda name, count: phrases.where("n_words > 0").select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    score = F.expr("CAST(2000000 AS DECIMAL(38, 0)) * a DIV (CAST(l AS DECIMAL(38, 0)) + r)").alias("score")
    weakest = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
               .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut")))

    inside = F.array(*[F.struct(F.lit(start).alias("start"), F.lit(size).alias("size"))
                       for size in range(2, longest) for start in range(1, longest - size + 2)])
    longer = (candidates.where("n_words > 2").select("lang", "a", "words", "n_words", F.inline(inside))
              .where("size < n_words AND start + size - 1 <= n_words")
              .select("lang", _joined(F.col("words"), F.col("start"), F.col("size")).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    alone = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around").cast("decimal(38,0)") < covered_percent * F.col("a").cast("decimal(38,0)")))
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no task ranks all phrases of a language.
    best = alone.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    totals = phrases.where("n_words = 0").select("lang", F.col("a").alias("n"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("bigint").alias("score"))
