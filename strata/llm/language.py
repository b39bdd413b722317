"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows from both ends, gives every
position a probability for each language, and pools them over the whole text.
It is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 128
HIDDEN = 8
PARTS = 300
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Two gated recurrent layers of ``HIDDEN`` cells, one for each direction, and a softmax over languages."""

    def __init__(self, classes: int, seed: int = 0, hidden: int = HIDDEN):
        random = np.random.default_rng(seed)
        draw = lambda *shape, scale: (random.standard_normal(shape) * scale).astype("f4")
        self.hidden = hidden
        self.p = {}
        for way in "fb":
            self.p[f"x{way}"] = draw(257, 3 * hidden, scale=0.3)  # the last row is padding
            self.p[f"h{way}"] = draw(hidden, 3 * hidden, scale=0.3)
        self.p["out"] = draw(2 * hidden, classes, scale=0.3)
        self.p["bias"] = np.zeros(classes, "f4")

    def _run(self, symbols: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """The states after each position; ``symbols`` has a row per position and a column per window."""
        h, inputs, weights = self.hidden, self.p[f"x{way}"], self.p[f"h{way}"]
        gates, new = np.ascontiguousarray(weights[:, :2 * h]), np.ascontiguousarray(weights[:, 2 * h:])
        state = np.zeros((symbols.shape[1], h), "f4")
        states = np.empty((*symbols.shape, h), "f4")
        for t in range(len(symbols)) if way == "f" else range(len(symbols) - 1, -1, -1):
            x = inputs[symbols[t]]
            zr = _sigmoid(x[:, :2 * h] + state @ gates)
            z, r = zr[:, :h], zr[:, h:]
            held = r * state
            c = np.tanh(x[:, 2 * h:] + held @ new)
            if trace is not None:
                trace.append((t, state, z, r, c))
            state = state + z * (c - state)
            states[t] = state
        return states

    def probabilities(self, symbols: np.ndarray, traces: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each position's probability for each language, and the states."""
        traces = traces if traces is not None else {"f": None, "b": None}
        states = [self._run(symbols, way, traces[way]) for way in "fb"]
        out, h = self.p["out"], self.hidden
        # With languages first, sums and maxima over them run along whole rows.
        scores = np.stack([states[0] @ out[:h, c] + states[1] @ out[h:, c] + self.p["bias"][c] for c in range(out.shape[1])])
        scores -= scores.max(0)
        np.exp(scores, out=scores)
        scores /= scores.sum(0)
        return scores, states

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The slope of the mean log loss over all positions that are not padding."""
        traces = {"f": [], "b": []}
        p, states = self.probabilities(symbols, traces)
        p, states = np.moveaxis(p, 0, 2), np.concatenate(states, axis=2)
        real = (symbols < 256)[:, :, None]
        p[:, np.arange(len(labels)), labels] -= 1
        error = (p * real / max(1, real.sum())).astype("f4")
        grads = {"out": np.einsum("tnh,tnc->hc", states, error), "bias": error.sum((0, 1))}
        back = error @ self.p["out"].T
        h = self.hidden
        for i, way in enumerate("fb"):
            inputs, weights = np.zeros_like(self.p[f"x{way}"]), self.p[f"h{way}"]
            slope = np.zeros_like(weights)
            carried = np.zeros((symbols.shape[1], h), "f4")
            for t, state, z, r, c in reversed(traces[way]):
                carried = carried + back[t, :, i * h:(i + 1) * h]
                dc = carried * z * (1 - c * c)
                dz = carried * (c - state) * z * (1 - z)
                held = dc @ weights[:, 2 * h:].T
                dr = held * state * r * (1 - r)
                dzr = np.concatenate([dz, dr], axis=1)
                np.add.at(inputs, symbols[t], np.concatenate([dzr, dc], axis=1))
                slope[:, :2 * h] += state.T @ dzr
                slope[:, 2 * h:] += (r * state).T @ dc
                carried = carried * (1 - z) + held * r + dzr @ weights[:, :2 * h].T
            grads[f"x{way}"], grads[f"h{way}"] = inputs, slope
        return grads

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 64, seed: int = 0) -> Network:
        """Adam over random batches; ``windows`` has a row per window."""
        random = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = random.integers(0, len(windows), batch)
            rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in self.gradients(windows[rows].T, labels[rows]).items():
                g = np.clip(g, -1, 1)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self


def windows_of(texts: list[str | None], width: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in padded windows, and the text that each window is from."""
    data = [(text or "").encode() for text in texts]
    counts = np.array([-(-len(d) // width) for d in data], "i8")
    out = np.full((int(counts.sum()), width), 256, "i2")
    row = 0
    for d, n in zip(data, counts, strict=True):
        flat = out[row:row + n].reshape(-1)
        flat[:len(d)] = np.frombuffer(d, "u1")
        row += n
    return out, np.repeat(np.arange(len(data)), counts)


def pooled(network: Network, texts: list[str | None], classes: int, at_once: int = 2048) -> np.ndarray:
    """Each text's probability for each language: the mean over its positions."""
    total = np.zeros((len(texts), classes))
    windows, owners = windows_of(texts)
    for i in range(0, len(windows), at_once):
        symbols = np.ascontiguousarray(windows[i:i + at_once].T)
        p = network.probabilities(symbols)[0]
        np.add.at(total, owners[i:i + at_once], (p * (symbols < 256)).sum(1).T)
    return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def train(documents: DataFrame, learnable: Column, sample: int = 900) -> tuple[Network | None, list[str]]:
    """A network and its languages, from up to ``sample`` texts of each language, chosen by hash.

    Each text gives one window from a place that its hash sets.
    """
    labelled = documents.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & learnable)
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    ranked = labelled.select("lang", F.substring("text", place, F.lit(WINDOW)).alias("text"), F.xxhash64("doc_id", "text").alias("turn"))
    # A common language is dealt over many groups, each giving a few texts.
    order = Window.partitionBy("lang", F.pmod("turn", F.lit(PARTS))).orderBy("turn")
    ranked = ranked.groupBy("lang", "turn").agg(F.min("text").alias("text")).withColumn("n", F.row_number().over(order)).where(
        F.col("n") <= max(1, sample // PARTS))
    rows = sorted((row["lang"], row["text"]) for row in ranked.collect())
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return None, []
    windows = np.concatenate([windows_of([text[:WINDOW]])[0][:1] for _, text in rows])
    labels = np.array([languages.index(lang) for lang, _ in rows])
    share = np.bincount(labels)
    order = np.concatenate([np.resize(np.flatnonzero(labels == c), share.max()) for c in range(len(languages))])
    return Network(len(languages)).fit(windows[order], labels[order]), languages


def identify(documents: DataFrame, learnable: Column | None = None, sample: int = 900) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` for every row of ``documents``.

    ``learnable`` says which rows may be learnt from; rows without ``lang`` never
    are.  A null text, or one without a letter, is ``und`` with score 0, as is
    every text if there is nothing to learn from.
    """
    network, languages = train(documents, F.lit(True) if learnable is None else learnable, sample)
    if network is None:
        return documents.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            p = pooled(network, texts.tolist(), len(languages))
            yield pd.DataFrame({"lang_pred": [languages[i] for i in p.argmax(1)], "score": p.max(1)})

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("known")
    found = F.pandas_udf(of_batches, "lang_pred string, score double")("text").alias("found")
    return documents.select("doc_id", known, found).select(
        "doc_id", F.when(F.col("known"), F.col("found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("known"), F.col("found.score")).otherwise(0.0).alias("score"))
