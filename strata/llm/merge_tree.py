"""Byte-level byte-pair encoding with a segment tree over each word's pairs.

A word starts as single bytes.  The leaves of its tree hold the ranks of
neighbouring pieces, every node the smaller of its two children, so the root is
always the leftmost pair of lowest rank.  Joining it changes three leaves, each
mended along one path to the root: a word of n bytes takes n log n steps.

Short words are merged many at a time, one row of an array for each word's tree;
long ones each on their own.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Contractions, letters, digits, other signs (each with at most one space before), white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PLACE_BITS = 32
ID_BITS = 31
NO_PAIR = 1 << 62
SHORT_WORD = 32
KNOWN_WORDS = 200_000
SLICE_CHARS = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """``pieces``: the bytes of each id; ``joins``: rank and resulting id of each pair of ids; ``special``: ids of texts that are never split."""

    pieces: dict[int, bytes]
    joins: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]

    @property
    def singles(self) -> dict[int, int]:
        return {piece[0]: i for i, piece in self.pieces.items() if len(piece) == 1}


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it can be printed, else one from U+0100 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE tokenizer file: its vocabulary, ranked merges and added tokens."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    letters, ids = byte_letters(), stored["model"]["vocab"]
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    pieces = {i: bytes(letters[c] for c in piece) for piece, i in ids.items() if piece not in special}
    merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in stored["model"]["merges"]]
    joins = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in reversed(list(enumerate(merges)))}
    return Vocabulary(pieces | {i: text.encode() for text, i in special.items()}, joins, special)


def merge_word(ids: list[int], joins: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """``ids`` after joining the leftmost pair of lowest rank for as long as any pair has one."""
    size = len(ids)
    if size < 2:
        return ids
    leaves = 1 << (size - 2).bit_length()
    ids = list(ids)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    tree = [NO_PAIR] * (2 * leaves)
    for place, pair in enumerate(pairwise(ids)):
        if pair in joins:
            tree[leaves + place] = joins[pair][0] << PLACE_BITS | place
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node:2 * node + 2])

    def put(place: int, end: int) -> None:
        """The leaf of the piece at ``place`` holds its pair with the one at ``end``."""
        join = joins.get((ids[place], ids[end])) if end < size else None
        value = NO_PAIR if join is None else join[0] << PLACE_BITS | place
        node = leaves + place
        while node and tree[node] != value:
            tree[node] = value
            beside = tree[node ^ 1]
            if beside < value:
                value = beside
            node >>= 1

    while tree[1] != NO_PAIR:
        left = tree[1] & (1 << PLACE_BITS) - 1
        right = after[left]
        ids[left] = joins[ids[left], ids[right]][1]
        ids[right] = -1
        after[left] = end = after[right]
        if end < size:
            before[end] = left
            put(right, size)
        put(left, end)
        if before[left] >= 0:
            put(before[left], left)
    return [i for i in ids if i >= 0]


class PairTable:
    """The ranks of pairs of ids, looked up for whole arrays."""

    def __init__(self, joins: dict[tuple[int, int], tuple[int, int]]):
        pairs = np.array([left << ID_BITS | right for left, right in joins], "i8")
        order = np.argsort(pairs)
        ranks, results = np.array(list(joins.values()), "i8").reshape(-1, 2).T
        self.pairs, self.ranks = np.append(pairs[order], NO_PAIR), np.append(ranks[order], 0)
        self.results = np.zeros(int(ranks.max(initial=0)) + 1, "i8")
        self.results[ranks] = results

    def keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The tree's entry for pairs of ids, -1 standing for no piece."""
        pairs = np.where((left < 0) | (right < 0), -1, left << ID_BITS | right)
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at] << PLACE_BITS | place, NO_PAIR)


def merge_rows(ids: np.ndarray, table: PairTable) -> np.ndarray:
    """``merge_word`` for many words: each row holds a word's ids, then -1 up to a width of a power of two.

    Pieces that were joined to the one before are -1 in the result.
    """
    count, leaves = ids.shape
    ids = np.concatenate((ids, np.full((count, 1), -1)), axis=1)
    places = np.arange(leaves)
    # The place after the last piece is the column of -1 at the end; so is the one before the first, as -1.
    after, before = np.tile(np.arange(1, leaves + 2), (count, 1)), np.tile(np.arange(-1, leaves), (count, 1))
    tree = np.full((count, 2 * leaves), NO_PAIR)
    tree[:, leaves:] = table.keys(ids[:, :-1], ids[:, 1:], places)
    node = leaves // 2
    while node:
        tree[:, node:2 * node] = np.minimum(tree[:, 2 * node:4 * node:2], tree[:, 2 * node + 1:4 * node:2])
        node //= 2
    rows, nodes = np.arange(count), tree.reshape(-1)
    while len(rows := rows[tree[rows, 1] != NO_PAIR]):
        root = tree[rows, 1]
        left = root & (1 << PLACE_BITS) - 1
        right = after[rows, left]
        end, start = after[rows, right], before[rows, left]
        joined = table.results[root >> PLACE_BITS]
        ids[rows, left], ids[rows, right] = joined, -1
        after[rows, left], before[rows, end] = end, left
        # The last leaf never has a pair, so it can stand for the place before the first.
        at = np.concatenate((right, left, start % leaves)) + leaves
        base = np.tile(rows * (2 * leaves), 3)
        nodes[base + at] = np.concatenate((np.full(len(rows), NO_PAIR), table.keys(joined, ids[rows, end], left), table.keys(ids[rows, start], joined, start)))
        while at[0] > 1:
            at >>= 1
            nodes[base + at] = np.minimum(nodes[base + 2 * at], nodes[base + 2 * at + 1])
    return ids[:, :-1]


class Encoder:
    """Encodes texts in one task, remembering the ids of words it has met as the bytes of 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary):
        self.joins, self.table = vocabulary.joins, PairTable(vocabulary.joins)
        singles = vocabulary.singles
        self.singles = np.array([singles.get(byte, 0) for byte in range(256)], "i8")
        # No word holds the text of a special token, as texts are cut there first.
        self.special = {text: np.array([i], "i4").tobytes() for text, i in vocabulary.special.items()}
        marks = "|".join(regex.escape(text) for text in sorted(self.special, key=len, reverse=True))
        self.marks = regex.compile(f"({marks})") if marks else None
        self.known = dict(self.special)

    def words(self, text: str | None) -> list[str]:
        """A text's words and special tokens."""
        parts = self.marks.split(text or "") if self.marks else [text or ""]
        return list(chain.from_iterable([part] if part in self.special else SPLIT.findall(part) for part in parts))

    def learn(self, words: set[str]) -> None:
        """Remember the ids of new words."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            data = word.encode()
            if len(data) > SHORT_WORD:
                self.known[word] = np.array(merge_word(self.singles[list(data)].tolist(), self.joins), "i4").tobytes()
            else:
                by_width.setdefault(1 << (len(data) - 1).bit_length(), []).append((word, data))
        for width, group in by_width.items():
            ids = self.singles[np.frombuffer(b"".join(data.ljust(width, b"\0") for _, data in group), "u1")].reshape(-1, width)
            sizes = np.array([len(data) for _, data in group])
            merged = merge_rows(np.where(np.arange(width) < sizes[:, None], ids, -1), self.table)
            pieces = merged[merged >= 0].astype("i4").tobytes()
            ends = (4 * np.cumsum((merged >= 0).sum(axis=1))).tolist()
            for (word, _), start, end in zip(group, [0, *ends], ends, strict=False):
                self.known[word] = pieces[start:end]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text."""
        split = [self.words(text) for text in texts]
        words = set(chain.from_iterable(split))
        new = words.difference(self.known)
        if len(self.known) > KNOWN_WORDS:
            self.known = self.special | {word: self.known[word] for word in words - new}
        self.learn(new)
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        offsets = np.concatenate(([0], np.cumsum([len(i) // 4 for i in ids]))).astype("i4")
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "i4")))


def _slices(texts: list[str | None]) -> Iterator[slice]:
    """Portions of about ``SLICE_CHARS``; a longer text is in one with all that come just before it."""
    start = held = 0
    for i, text in enumerate(texts, 1):
        held += len(text or "")
        if held >= SLICE_CHARS or i == len(texts):
            yield slice(start, i)
            start, held = i, 0


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and the text's token ``ids``, one row for each row of ``documents``.

    A null or empty text has no ids; the text of a special token becomes its id.
    Repeated rows are encoded each; an empty table gives an empty one.
    """
    rows = documents.select("doc_id", "text")
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary.pieces, vocabulary.joins, vocabulary.special))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(*shared.value))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in _slices(texts):
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], encoder.encode(texts[part])], ["doc_id", "ids"])

    return rows.mapInArrow(encoded, T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded`` added: the text that its ``ids`` stand for, special tokens included."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.pieces)
    at = encoded.columns.index("ids")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = np.full(max(shared.value, default=-1) + 1, b"", dtype=object)
        pieces[list(shared.value)] = list(shared.value.values())
        for batch in batches:
            # One text's pieces at a time.
            texts = [b"".join(pieces[ids.values.to_numpy()].tolist() if ids.is_valid else ()).decode("utf-8", "replace") for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, "string")], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))
