"""Byte-level byte-pair encoding with Spark's higher-order functions.

A text is split into words by a pattern; each word starts as an array of single
bytes, and a fold joins the neighbouring pair of lowest rank until no pair has
a rank.  Ranks, and the ids of the corpus's most frequent words, are looked up
in literal hash tables that travel with the plan.  A frequent word is thus
folded once for the whole corpus; any other word is folded where it stands, so
the size of the table of frequent words changes the speed, never the result.
"""

from __future__ import annotations

import base64
from array import array
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Contractions, letters, digits, other signs (each with at most one space before), white space.
SPLIT_PATTERN = (r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# An entry of a fold holds, from its highest bits: the rank of joining this piece with the next one,
# where the piece starts, and the piece's id.
ID_BITS, RANK_AT = 18, 45
NO_RANK = (1 << ID_BITS) - 1
PAIR_SLOTS = 196_613
PIECE_SLOTS = 1 << 16
FREQUENT_WORDS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file at ``path``: a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


def words_of(text: Column) -> Column:
    """The words of a text (null: none), which joined give the text again."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))


def _slot(key: Column, slots: int) -> Column:
    return F.crc32(key).bitwiseAND(slots - 1).cast("int")


def _hash_table(entries: DataFrame, slots: int) -> Column:
    """Rows of ``slot``, ``key`` and ``value`` as one array of small maps, indexed by slot."""
    filed = entries.groupBy("slot").agg(F.collect_list(F.struct("key", "value")).alias("entries"))
    every = entries.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    ordered = every.join(filed, "slot", "left").agg(F.array_sort(F.collect_list(F.struct("slot", "entries"))).alias("slots"))
    return ordered.select(F.transform("slots", lambda s: F.map_from_entries(s["entries"]))).scalar()


def word_slots(limit: int) -> int:
    """Slots for a table of ``limit`` words: a power of two, for one to two words each."""
    return 1 << (limit // 2).bit_length()


def rank_table(spark: SparkSession, ranks: dict[bytes, int]) -> Column:
    """The rank map as one value, made for folding words.

    ``pairs`` gives the rank of joining two ids, ``pieces`` the id of a whole
    word; both are arrays of small maps, indexed by a hash.  ``firsts`` and
    ``lasts`` give the entry that a word's byte starts with, by the byte and the
    one after it.  Every single byte needs a rank.
    """
    if max(ranks.values(), default=0) >= NO_RANK:
        raise ValueError(f"ranks must be below {NO_RANK}")
    pairs, joined = array("q"), array("q")
    for piece, rank in ranks.items():
        for cut in range(1, len(piece)):
            left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if left is not None and right is not None:
                pairs.append(left << ID_BITS | right)
                joined.append(rank << RANK_AT)
    pair, pieces = np.array(pairs, "i8"), [crc32(piece) & PIECE_SLOTS - 1 for piece in ranks]
    by_pair = pa.table({"slot": pa.array(pair % PAIR_SLOTS, "int32"), "key": pair, "value": np.array(joined, "i8")})
    by_piece = pa.table({"slot": pa.array(pieces, "int32"), "key": pa.array(ranks, "binary"), "value": pa.array(ranks.values(), "int32")})
    # These bits of the checksum differ for any two different bytes or pairs of bytes.
    firsts, lasts = [0] * (1 << 16), [0] * (1 << 8)
    for a in range(256):
        one = bytes([a])
        lasts[crc32(one) & 0xFF] = NO_RANK << RANK_AT | ranks[one]
        for b in range(256):
            two = bytes([a, b])
            firsts[crc32(two) >> 8 & 0xFFFF] = ranks.get(two, NO_RANK) << RANK_AT | ranks[one]
    tables = [_hash_table(spark.createDataFrame(by_pair), PAIR_SLOTS).alias("pairs"), _hash_table(spark.createDataFrame(by_piece), PIECE_SLOTS).alias("pieces")]
    rows = spark.createDataFrame([(firsts, lasts)], "firsts array<bigint>, lasts array<bigint>")
    return rows.select(F.struct(*tables, "firsts", "lasts")).scalar()


def fold_word(word: Column, table: Column) -> Column:
    """The ids of one word: join the leftmost pair of lowest rank until none has one.

    The smallest entry is that pair, as an entry starts with its rank and place,
    and the rank is also the id of what the two pieces become.
    """
    no_rank = F.lit(NO_RANK << RANK_AT)

    def id_of(entry: Column) -> Column:
        return entry.bitwiseAND(F.lit(NO_RANK))

    def rank(left: Column, right: Column) -> Column:
        pair = F.shiftleft(left, ID_BITS).bitwiseOR(right)
        return F.least(F.element_at(F.get(table["pairs"], (pair % PAIR_SLOTS).cast("int")), pair), no_rank)

    def begin(data: Column) -> Column:
        size = F.octet_length(data)
        first = lambda i: F.get(table["firsts"], F.shiftright(F.crc32(F.substring(data, i, F.lit(2))), 8).bitwiseAND(0xFFFF).cast("int"))
        last = lambda i: F.get(table["lasts"], F.crc32(F.substring(data, i, F.lit(1))).bitwiseAND(0xFF).cast("int"))
        return F.transform(F.sequence(F.lit(1), size), lambda i: F.shiftleft(i.cast("bigint"), ID_BITS).bitwiseOR(
            F.when(i < size, first(i)).otherwise(last(i))))

    def join_at(entries: Column, p: Column) -> Column:
        """Join piece ``p`` (from 0) with the next; only it and the piece before get new ranks."""
        joined = F.shiftright(F.get(entries, p), RANK_AT)
        place, place_and_id = F.lit((1 << RANK_AT) - (1 << ID_BITS)), F.lit((1 << RANK_AT) - 1)
        return F.transform(F.array_remove(entries, F.get(entries, p + 1)), lambda entry, i: (
            F.when(i == p, rank(joined, id_of(F.get(entries, p + 2))).bitwiseOR(entry.bitwiseAND(place)).bitwiseOR(joined))
            .when(i == p - 1, rank(id_of(entry), joined).bitwiseOR(entry.bitwiseAND(place_and_id))).otherwise(entry)))

    def step(entries: Column, _: Column) -> Column:
        lowest = F.array_min(entries)
        return F.when(lowest >= no_rank, entries).otherwise(
            F.aggregate(F.array(F.array_position(entries, lowest).cast("int") - 1), entries, join_at))

    data = word.cast("binary")
    whole = F.element_at(F.get(table["pieces"], _slot(data, PIECE_SLOTS)), data)
    return F.when(whole.isNotNull(), F.array(whole)).otherwise(F.aggregate(
        F.sequence(F.lit(1), F.octet_length(word)), F.get(F.transform(F.array(data), begin), F.lit(0)), step,
        lambda entries: F.transform(entries, lambda entry: id_of(entry).cast("int"))))


def frequent_words(documents: DataFrame, ranks: Column, limit: int = FREQUENT_WORDS) -> Column:
    """The corpus's ``limit`` most frequent words with their ids, as one hash table.

    Words are counted over all documents; ties go to the smaller word.
    """
    counts = documents.select(F.explode(words_of(F.col("text"))).alias("word")).groupBy("word").count()
    top = counts.orderBy(F.desc("count"), "word").limit(limit).repartition("word")
    folded = (top.select("word", ranks.alias("table"))
              .select("word", F.get(F.transform(F.array("table"), lambda t: fold_word(F.col("word"), t)), F.lit(0)).alias("ids")))
    slots = word_slots(limit)
    return _hash_table(folded.select(_slot(F.col("word"), slots).alias("slot"), F.col("word").alias("key"), F.col("ids").alias("value")), slots)


def encode(documents: DataFrame, ranks: dict[bytes, int], limit: int = FREQUENT_WORDS) -> DataFrame:
    """``doc_id`` and the text's token ``ids``, one row for each row of ``documents``.

    A null or empty text has no ids.  Repeated rows are encoded each; an empty
    table gives an empty one.  ``limit`` bounds the table of frequent words.
    """
    rows = documents.select("doc_id", "text")
    table = rank_table(documents.sparkSession, ranks)
    known = frequent_words(rows, table, limit)

    def ids(word: Column, ranks_: Column, known_: Column) -> Column:
        return F.coalesce(F.element_at(F.get(known_, _slot(word, word_slots(limit))), word), fold_word(word, ranks_))

    # One pass binds both tables, so that they stay out of the rows.
    tables = F.array(F.struct(F.col("ranks"), F.col("known")))
    return (rows.select("doc_id", "text", table.alias("ranks"), known.alias("known"))
            .select("doc_id", F.get(F.transform(tables, lambda t: F.flatten(F.transform(
                words_of(F.col("text")), lambda word: ids(word, t["ranks"], t["known"])))), F.lit(0)).alias("ids")))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``data`` added: the bytes that its ``ids`` stand for."""
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex()
    table = encoded.sparkSession.createDataFrame([(pieces,)], "pieces array<string>").scalar()
    joined = F.transform(F.array("_pieces"), lambda t: F.array_join(F.transform("ids", lambda i: F.get(t, i)), ""))
    return encoded.select("*", table.alias("_pieces")).select(
        *[encoded[c] for c in encoded.columns], F.unhex(F.get(joined, F.lit(0))).alias("data"))
