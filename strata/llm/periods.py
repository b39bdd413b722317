"""Stretches of a text that repeat themselves several times over.

A run with period q stands at least four times in a row, so some aligned block
of b words (b <= q < 2b, b a power of two) and the blocks after it all recur q
words later.  For each such b, number-theoretic transforms give the squared
differences between every block and every place in the window that follows, in
exact arithmetic: where the sum is zero, the block recurs.  Those distances
seed the search; comparing the words that far apart gives each run's ends.

Texts are worked through together, divided by words that occur nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEATS = 4
SHORTEST = 6
CHUNK_WORDS = 1 << 18
PORTION_WORDS = 1 << 16
PRIME, GENERATOR = np.uint64(998_244_353), 3


def _modulo(x: np.ndarray) -> np.ndarray:
    return x - x // PRIME * PRIME


def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (int(PRIME) - 1) // size * (-1 if inverse else 1), int(PRIME))
    powers = np.ones(1, "u8")
    while len(powers) < size // 2:
        powers = np.concatenate((powers, _modulo(powers * np.uint64(pow(root, len(powers), int(PRIME))))))
    return powers


def transform(columns: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each column, its values in bit-reversed order."""
    size, count = columns.shape
    width, bound = size, 1
    while width > 1:
        parts = columns.reshape(-1, 2, width // 2, count)
        left, right = parts[:, 0], parts[:, 1]
        columns = np.empty_like(parts)
        np.add(left, right, out=columns[:, 0])
        columns[:, 1] = _modulo((left + (PRIME * np.uint64(bound) - right)) * _roots(width, False)[:, None])
        # Sums stay unreduced for as long as their products fit into 64 bits.
        bound *= 2
        if bound > 4:
            columns, bound = _modulo(columns), 1
        width //= 2
    return _modulo(columns.reshape(size, count))


def back(columns: np.ndarray) -> np.ndarray:
    """Undoes ``transform``."""
    size, count = columns.shape
    width, bound = 2, 1
    while width <= size:
        parts = columns.reshape(-1, 2, width // 2, count)
        left, right = parts[:, 0], _modulo(parts[:, 1] * _roots(width, True)[:, None])
        columns = np.empty_like(parts)
        np.add(left, right, out=columns[:, 0])
        np.subtract(left + PRIME, right, out=columns[:, 1])
        bound += 1
        if bound > 8:
            columns, bound = _modulo(columns), 1
        width *= 2
    return _modulo(_modulo(columns.reshape(size, count)) * np.uint64(pow(size, -1, int(PRIME))))


def recurrences(words: np.ndarray, blocks: np.ndarray, asked: np.ndarray, width: int) -> np.ndarray:
    """Whether a block of ``width`` words recurs ``width`` + j words later, for j from 0 to ``width`` - 1.

    ``asked`` are places in ``blocks``, the starts of all blocks; the next two
    blocks follow there, and make up the window.  The sum of squared differences
    is the sum of both squares less twice the products, which are one
    convolution for all places of the window.  A true match is never missed; a
    false one would need a sum that the prime divides.

    One transform for each block serves it both as block and as either half of a
    window: a shift by half the size changes signs, and reading a block backwards
    swaps frequencies with their negatives.
    """
    out = np.empty((len(asked), width), dtype=bool)
    inside = np.arange(width)
    negative = np.concatenate([[0], *[np.arange(2 * n - 1, n - 1, -1) for n in 2 ** np.arange(width.bit_length())]])
    step = max(1, PORTION_WORDS // width)
    for part in range(0, len(asked), step):
        at = asked[part:part + step]
        low = at[0]
        at = at - low
        padded = np.zeros((2 * width, at[-1] + 3), "u8")
        padded[:width] = words[blocks[low:low + padded.shape[1]] + inside[:, None]]
        squares = np.cumsum(_modulo(padded[:width] * padded[:width]), axis=0, dtype="u8")
        # The window from place j on: the next block without its first j words, and as many of the one after it.
        both = np.repeat((squares[-1, at] + squares[-1, at + 1])[None], width, axis=0)
        both[1:] += squares[:-1, at + 2] + (PRIME * np.uint64(width) - squares[:-1, at + 1])
        spectrum = transform(padded)
        second = spectrum[:, at + 2]
        second[width:] = PRIME - second[width:]
        products = back(_modulo(spectrum[:, at][negative] * (spectrum[:, at + 1] + second)))[:width]
        out[part:part + step] = (_modulo(products + products) == _modulo(both)).T
    return out


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of texts given as arrays of word numbers: text, start, length and period of each.

    A run has at least ``SHORTEST`` words and ``REPEATS`` periods, its period is
    the smallest one, and no neighbouring word continues it.
    """
    sizes = np.array([len(text) for text in texts], "i8")
    begins = np.concatenate(([0], np.cumsum(sizes + 1)[:-1])).astype("i8") if len(texts) else np.zeros(0, "i8")
    longest = int(sizes.max(initial=0))
    # After each text comes a number of its own, and room for the last window.
    words = np.zeros(int((sizes + 1).sum()) + 4 * longest + 4, "u8")
    distinct = int(max((text.max(initial=0) for text in texts), default=0)) + 1
    for begin, size, text in zip(begins, sizes, texts, strict=True):
        words[begin:begin + size] = text
    words[begins + sizes] = distinct + np.arange(len(texts))
    total = int((sizes + 1).sum())
    words[total:] = distinct + len(texts) + np.arange(len(words) - total)

    found: dict[tuple[int, int], int] = {}
    reach = np.zeros(len(words), "i8")
    width = 1
    while REPEATS * width <= longest:
        # All whole blocks of a text and the one after them.
        per_text = np.where(sizes >= max(SHORTEST, REPEATS * width), sizes // width + 1, 0)
        text_of = np.repeat(np.arange(len(texts)), per_text)
        nth = np.arange(len(text_of)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        blocks = begins[text_of] + nth * width
        asked = np.flatnonzero(nth < per_text[text_of] - 2)
        # A window's places past the text match nothing, as those words occur once.
        recurs = recurrences(words, blocks, asked, width)
        # In a run, the next block recurs at the same distance.
        follows = np.flatnonzero(text_of[asked[1:]] == text_of[asked[:-1]])
        block, distance = np.nonzero(recurs[follows] & recurs[follows + 1])
        seeds, distance = blocks[asked[follows[block]]], distance + width
        # Within a run of a smaller period, a longer one is nothing new.
        seeds, distance = seeds[new := np.maximum.accumulate(reach)[seeds] < seeds + distance + width], distance[new]
        for period in np.unique(distance).tolist():
            same = np.concatenate(([False], words[:-period] == words[period:], [False]))
            edges = np.flatnonzero(same[1:] != same[:-1])
            starts, ends = edges[::2], edges[1::2] + period
            for start, end in zip(*(side[ends - starts >= max(SHORTEST, REPEATS * period)].tolist() for side in (starts, ends)), strict=True):
                if found.setdefault((start, end), period) == period:
                    reach[start] = max(reach[start], end)
        width *= 2
    runs = np.array(sorted((start, period, end) for (start, end), period in found.items()), "i8").reshape(-1, 3)
    text = np.searchsorted(begins, runs[:, 0], "right") - 1
    return text, runs[:, 0] - begins[text], runs[:, 2] - runs[:, 0], runs[:, 1]


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed``, one row for each row of ``documents``.

    ``runs`` holds the ``start`` (word number), ``length`` and ``period`` of every
    run, by start, then period.  ``collapsed`` is the text with each run cut to its
    first period, its words joined by single spaces.  Words are divided by ASCII
    white space.  A null or empty text has no runs and collapses to an empty one.
    Repeated rows are searched each; an empty table gives an empty one.
    """
    rows = documents.select("doc_id", "text")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                ids.append(doc_id)
                texts.append((text or "").encode().split())
                held += len(texts[-1])
                if held >= CHUNK_WORDS:
                    yield _searched(batch.schema.field(0), ids, texts)
                    ids, texts, held = [], [], 0
            if texts:
                yield _searched(batch.schema.field(0), ids, texts)

    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return rows.mapInArrow(searched, schema)


def _searched(doc_id: pa.Field, ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
    numbers, _ = pd.factorize(np.array([word for text in texts for word in text], dtype=object))
    sizes = np.array([len(text) for text in texts], "i8")
    ends = np.cumsum(sizes)
    text, *runs = find_runs(np.split(numbers, ends[:-1]) if texts else [])
    dropped = np.zeros(len(numbers) + 1, "i8")
    begins = (ends - sizes)[text] + runs[0]
    np.add.at(dropped, begins + runs[2], 1)
    np.add.at(dropped, begins + runs[1], -1)
    kept = np.split(np.cumsum(dropped[:-1]) == 0, ends[:-1])
    collapsed = [b" ".join(words if keep.all() else [word for word, stays in zip(words, keep.tolist(), strict=True) if stays]).decode()
                 for words, keep in zip(texts, kept, strict=True)]
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype("i4")
    structs = pa.StructArray.from_arrays([pa.array(column) for column in runs], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays([pa.array(ids, doc_id.type), pa.ListArray.from_arrays(pa.array(offsets), structs), pa.array(collapsed, "string")],
                                      ["doc_id", "runs", "collapsed"])


def strongest(runs: str = "runs") -> Column:
    """The run with the most periods, compared exactly; of equal ones the first."""
    first = F.get(runs, F.lit(0))
    return F.aggregate(runs, first, lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
