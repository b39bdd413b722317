"""Scoring documents by masked pseudo-likelihood.

A small network sees the tokens on both sides of a position, but not the token
there, and gives its probability.  The summed log probabilities of all tokens
score a document: text unlike the corpus scores low.

Tokens are words, counted over all documents.  The network predicts a word's class:
the most frequent words have one each, the others share one with words of the same
ending.  A word's probability within its class is its share of the class's tokens,
so the vocabulary grows with the corpus while a token costs the same.  Words too rare
to be listed share alike what is left of their class.  The network is trained in
numpy inside Spark tasks: in every round each task starts from the same weights,
learns from a share of the windows of each of its documents, and the results are
averaged.  All rounds together learn from the window around every token once.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import new_work_dir

CLASSES = 256
SHARED = 64
LISTED = 10
REACH = 2
HIDDEN = 16
PAD = CLASSES
OFFSETS = [i for i in range(-REACH, REACH + 1) if i]
FIRST_ROWS = np.arange(len(OFFSETS)) * (CLASSES + 1)  # of each offset in the input matrix


def start_weights(seed: int = 0) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    return {"in": (random.standard_normal((len(OFFSETS), CLASSES + 1, HIDDEN)) * 0.1).astype("f4"),
            "hidden": np.zeros(HIDDEN, "f4"),
            "out": (random.standard_normal((HIDDEN, CLASSES)) * 0.1).astype("f4"),
            "bias": np.zeros(CLASSES, "f4")}


def contexts(tokens: np.ndarray) -> np.ndarray:
    """The classes around every position of one document, padded at its ends."""
    padded = np.concatenate([np.full(REACH, PAD, "i2"), tokens, np.full(REACH, PAD, "i2")])
    return np.stack([padded[REACH + i:REACH + i + len(tokens)] for i in OFFSETS], axis=1)


def log_probabilities(weights: dict[str, np.ndarray], around: np.ndarray, tokens: np.ndarray, at_once: int = 1024) -> np.ndarray:
    """The log probability of every token given its context."""
    out = np.empty(len(tokens), "f4")
    for i in range(0, len(tokens), at_once):
        state, logits = _forward(weights, around[i:i + at_once])
        own = tokens[i:i + at_once]
        chosen = logits[np.arange(len(own)), own]
        out[i:i + at_once] = chosen - np.log(np.exp(logits, out=logits).sum(1))
    return out


def _forward(weights: dict[str, np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    state = weights["in"].reshape(-1, HIDDEN)[around + FIRST_ROWS].sum(1)
    state += weights["hidden"]
    np.tanh(state, out=state)
    return state, state @ weights["out"] + weights["bias"]


def learn(weights: dict[str, np.ndarray], around: np.ndarray, tokens: np.ndarray, rate: float, batch: int = 128) -> None:
    """Gradient steps over batches of windows, changing ``weights``."""
    shape, cells = weights["in"].shape, np.arange(HIDDEN)
    ones = np.ones(max(batch, CLASSES), "f4")  # products with it are faster than sums
    for i in range(0, len(tokens), batch):
        near, own = around[i:i + batch], tokens[i:i + batch]
        state, logits = _forward(weights, near)
        error = np.exp(logits, out=logits)
        error *= (1 / (len(own) * (error @ ones[:CLASSES])))[:, None]
        error[np.arange(len(own)), own] -= 1 / len(own)
        back = (error @ weights["out"].T) * (1 - state * state)
        weights["out"] -= rate * (state.T @ error)
        weights["bias"] -= rate * (ones[:len(own)] @ error)
        weights["hidden"] -= rate * back.sum(0)
        places = ((near + FIRST_ROWS)[:, :, None] * HIDDEN + cells).ravel()
        steps = np.bincount(places, np.repeat(rate * back[:, None], shape[0], 1).ravel(), weights["in"].size)
        weights["in"] -= steps.reshape(shape).astype("f4")


def windows(documents: Iterable[bytes], turn: int, rounds: int, at_once: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The contexts and tokens at every ``rounds``-th position from ``turn`` on, from about ``at_once`` tokens at a time."""
    near, right, size = [], [], 0
    for data in documents:
        tokens = np.frombuffer(data, "u1").astype("i2")
        near.append(contexts(tokens)[turn::rounds])
        right.append(tokens[turn::rounds])
        size += len(tokens)
        if size >= at_once:
            yield np.concatenate(near), np.concatenate(right)
            near, right, size = [], [], 0
    if size:
        yield np.concatenate(near), np.concatenate(right)


class Vocabulary(NamedTuple):
    """``own``: classes of the most frequent words; ``counts``: the other words found ``LISTED`` times or more.

    For each shared class, ``totals`` counts its tokens, and ``rare`` is how often
    a word of it that is not listed occurs on average.
    """

    own: dict[str, int]
    counts: dict[str, int]
    totals: dict[int, int]
    rare: dict[int, float]


def shared_class(word: str) -> int:
    return CLASSES - SHARED + crc32(word[-3:].encode()) % SHARED


def vocabulary(documents: DataFrame) -> Vocabulary:
    """The words of all documents; of equally frequent ones the smaller has a class of its own first."""

    def frame(found: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": list(found), "class": list(map(shared_class, found)), "n": list(found.values())}).astype({"word": str})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update((text or "").lower().split())
                if len(found) > 250_000:
                    yield frame(found)
                    found = Counter()
        if found:
            yield frame(found)

    words = documents.select("text").mapInPandas(count, "word string, class int, n bigint").groupBy("word", "class").agg(F.sum("n").alias("n"))
    listed = F.when(F.col("n") >= LISTED, F.col("word")).alias("word")
    found = words.groupBy("class", listed).agg(F.count("*").alias("words"), F.sum("n").alias("n")).toArrow()
    shared, word, kinds, n = (found[name].to_pylist() for name in ("class", "word", "words", "n"))
    counts = {w: k for w, k in zip(word, n, strict=True) if w is not None}
    top = heapq.nsmallest(CLASSES - SHARED, counts, key=lambda w: (-counts[w], w))
    own = {w: i for i, w in enumerate(top)}
    totals, rare = Counter(), {}
    for c, w, of, k in zip(shared, word, kinds, n, strict=True):
        if w not in own:
            totals[c] += k
        if w is None:
            rare[c] = k / of
    return Vocabulary(own, {w: k for w, k in counts.items() if w not in own}, dict(totals), rare)


def tokenise(documents: DataFrame, known: Vocabulary) -> DataFrame:
    """``doc_id``, ``tokens`` (the class of each word as a byte) and ``within``.

    ``within`` sums the log probabilities of the words within their classes.
    """

    def classes(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen, share = dict(known.own), dict.fromkeys(known.own, 0.0)
        for texts in batches:
            tokens, within = [], []
            for text in texts:
                if len(seen) > 150_000:  # bounds memory; forgotten words are worked out again
                    seen, share = dict(known.own), dict.fromkeys(known.own, 0.0)
                words = (text or "").lower().split()
                for word in words:
                    if word not in seen:
                        seen[word] = c = shared_class(word)
                        share[word] = math.log((known.counts.get(word) or known.rare[c]) / known.totals[c])
                tokens.append(bytes(map(seen.__getitem__, words)))
                within.append(math.fsum(map(share.__getitem__, words)))
            yield pd.DataFrame({"tokens": tokens, "within": within})

    return documents.select("doc_id", F.pandas_udf(classes, "tokens binary, within double")("text").alias("of")).select("doc_id", "of.*")


def train(encoded: DataFrame, rounds: int = 3, rate: float = 0.5) -> dict[str, np.ndarray]:
    """Weights learnt from all windows of all documents, every ``rounds``-th of them in each round."""
    weights = start_weights()
    shapes = {name: w.shape for name, w in weights.items()}

    def local(start: dict[str, np.ndarray], turn: int):
        def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, seen = {k: v.copy() for k, v in start.items()}, 0
            for batch in batches:
                for near, tokens in windows(batch["tokens"], turn, rounds):
                    mixed = np.random.default_rng(turn).permutation(len(tokens))
                    learn(own, near[mixed], tokens[mixed], rate / (1 + turn))
                    seen += len(tokens)
            if seen:
                flat = np.concatenate([own[k].ravel() for k in shapes]).astype("f8") * seen
                yield pd.DataFrame({"place": np.arange(len(flat) + 1), "value": np.append(flat, seen)})

        return of_batches

    for turn in range(rounds):
        sums = encoded.select("tokens").mapInPandas(local(weights, turn), "place int, value double")
        rows = sums.groupBy("place").agg(F.sum("value").alias("value")).collect()
        if not rows:
            break
        flat = np.empty(len(rows))
        flat[[row["place"] for row in rows]] = [row["value"] for row in rows]
        flat, at = flat[:-1] / flat[-1], 0
        for name, shape in shapes.items():
            size = int(np.prod(shape))
            weights[name] = flat[at:at + size].reshape(shape).astype("f4")
            at += size
    return weights


def score(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``log_likelihood`` (the sum over tokens) and ``score`` (the mean) of every row.

    A null, empty or blank text has no tokens, a sum of 0 and a null score.
    Repeated rows are scored each; an empty table gives an empty one.
    """
    folder = new_work_dir(documents.sparkSession, "tokens")
    rows = documents.select("doc_id", "text")
    tokenise(rows, vocabulary(rows)).write.parquet(folder)
    encoded = documents.sparkSession.read.parquet(folder)
    weights = train(encoded)

    def sums(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            tokens = [np.frombuffer(data, "u1").astype("i2") for data in batch]
            ends = np.cumsum([0, *map(len, tokens)])
            around = np.concatenate([contexts(t) for t in tokens])
            logs = log_probabilities(weights, around, np.concatenate(tokens))
            totals = np.concatenate([[0.0], np.cumsum(logs, dtype="f8")])
            yield pd.Series(totals[ends[1:]] - totals[ends[:-1]])

    scored = encoded.select("doc_id", F.octet_length("tokens").cast("bigint").alias("n_tokens"),
                            (F.pandas_udf(sums, "double")("tokens") + F.col("within")).alias("log_likelihood"))
    return scored.select("*", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")).alias("score"))
