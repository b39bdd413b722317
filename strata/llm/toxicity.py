"""Toxicity by a weighted lexicon.

Texts are folded first: look-alike letters of other scripts become Latin ones and
digits that stand for letters become those letters.  As 1 stands for both i and l,
these two count as one letter.  The lexicon holds words and
beginnings of words, each weighted by how much more often labelled toxic texts
hold it than others.  An Aho-Corasick automaton finds the longest entry at each
word start in one pass; phrases listed as exceptions count nothing and cover the
entries inside them.  The summed weights, also relative to the text's length, are
calibrated to a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters of other scripts and the Latin letters they look like.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁӏαβεικνορτυχ", "abekmhopctyxijsdlabeikvoptux", strict=True))
# Digits and signs written for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a"}
LETTERS = {c: "i" if letter == "l" else letter for c, letter in (LOOK_ALIKES | DIGITS | {"l": "l"}).items()}
FOLDS = str.maketrans(LETTERS | {c: " " for c in "\t\n\r\x0b\x0c.,;:!?\"()[]{}<>/\\|-_#$%&*+=~`^'"})
# Phrases in which an entry is meant literally.
EXCEPTIONS = ("trash can", "trash bin", "white trash bag", "clown fish", "clownfish", "pathetic fallacy", "pond scum")
PREFIXES = range(3, 9)


def fold(text: str) -> str:
    """The text in lower case, look-alikes and digits folded, l as i, other signs as spaces."""
    return f" {text.lower().translate(FOLDS)} "


def training_rows(documents: DataFrame, labels: DataFrame, learnable: Column, sample: int) -> DataFrame:
    """``text`` and ``toxic`` of up to ``sample`` labelled documents, each text once, chosen by hash.

    An id with several labels counts as toxic if any says so.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & learnable)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = documents.select("doc_id", "text").where(F.length("text") > 0)
    return texts.join(F.broadcast(chosen), "doc_id").groupBy(F.xxhash64("text").alias("body")).agg(
        F.first("text").alias("text"), F.max("toxic").alias("toxic"))


def learn_lexicon(rows: DataFrame, least: int = 3, entries: int = 4000) -> dict[str, float]:
    """Words and beginnings of words with their weights, from ``text`` and ``toxic``.

    An entry occurs in ``least`` toxic texts or more, and there at least four
    times as often as elsewhere.  A longer entry that says no more than its own
    beginning is left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [Counter(), Counter()]
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = set(fold(text).split())
                parts = {word[:n] for word in words for n in PREFIXES if len(word) >= n}
                found[int(toxic == 1)].update(parts)
        for toxic, counts in enumerate(found):
            yield pd.DataFrame({"part": list(counts), "toxic": toxic, "n": list(counts.values())}).astype({"part": str})

    totals = {row["toxic"] == 1: row["count"] for row in rows.groupBy("toxic").count().collect()}
    bad, good = totals.get(True, 0), totals.get(False, 0)
    if not bad or not good:
        return {}
    counts = rows.select("text", "toxic").mapInPandas(count, "part string, toxic int, n bigint").groupBy("part").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))
    weight = F.log((F.col("bad") + 0.5) / bad / ((F.col("good") + 0.5) / good))
    top = (counts.where(F.col("bad") >= least).withColumn("weight", weight).where(F.col("weight") >= math.log(4))
           .orderBy(F.desc(F.col("weight") * F.col("bad")), "part").limit(entries).collect())
    weights = {row["part"]: row["weight"] for row in top}
    return {part: w for part, w in weights.items() if not any(weights.get(part[:n], -1) >= w - 0.2 for n in PREFIXES if n < len(part))}


def automaton(lexicon: dict[str, float], exceptions=EXCEPTIONS):
    """The Aho-Corasick automaton of the entries at word starts, and of the exceptions as whole phrases.

    Each is found with its length and weight; exceptions have none.
    """
    import ahocorasick

    machine = ahocorasick.Automaton()
    for entry, weight in lexicon.items():
        start = fold(entry).rstrip()
        machine.add_word(start, (len(start), weight))
    for phrase in exceptions:
        whole = f" {fold(phrase).strip()} "
        machine.add_word(whole, (len(whole), None))
    machine.make_automaton()
    return machine


def features(text: str | None, machine) -> tuple[float, float, float]:
    """The matched weight, the same per hundred words, and the heaviest match, on a log scale."""
    if not text:
        return 0.0, 0.0, 0.0
    folded = " ".join(fold(text).split())
    folded = f" {folded} "
    longest, phrases = {}, []
    for end, (length, weight) in machine.iter(folded):
        if weight is None:
            phrases.append((end - length, end))
        else:
            longest[end - length] = end, weight  # matches come by their ends, so longer ones later
    hits = [weight for start, (end, weight) in longest.items() if not any(a <= start and end <= b for a, b in phrases)]
    total = sum(hits)
    return math.log1p(total), math.log1p(100 * total / max(1, folded.count(" ") - 1)), max(hits, default=0.0)


def measured(text: Column, lexicon: dict[str, float], exceptions=EXCEPTIONS) -> Column:
    """The features of a text column."""

    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        machine = automaton(lexicon, exceptions)
        for texts in batches:
            yield pd.DataFrame([features(text, machine) for text in texts], columns=["weight", "density", "heaviest"], dtype="f8")

    return F.pandas_udf(of_batches, "weight double, density double, heaviest double")(text)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> list[float]:
    """The intercept and weights of a logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w * (np.arange(len(w)) > 0)
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w.tolist()


def score(documents: DataFrame, labels: DataFrame, learnable: Column | None = None, sample: int = 20_000,
          exceptions=EXCEPTIONS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher if likelier toxic) of every row of ``documents``.

    ``learnable`` says which rows of ``labels`` (by ``doc_id``) may be learnt
    from; ``sample`` bounds how many are.  Half of them give the lexicon, the
    other half the calibration.  Null and empty texts match nothing.  Without
    toxic and other examples every score is 0.
    """
    rows = training_rows(documents, labels, F.lit(True) if learnable is None else learnable, sample).checkpoint()
    lexicon = learn_lexicon(rows.where("body % 2 = 0"))
    if not lexicon:
        return documents.select("doc_id", F.lit(0.0).alias("score"))
    held = rows.where("body % 2 != 0").select("toxic", measured(F.col("text"), lexicon, exceptions).alias("f")).select("toxic", "f.*")
    held = np.array(held.collect(), "f8").reshape(-1, 4)
    if len(set(held[:, 0])) < 2:
        return documents.select("doc_id", F.lit(0.0).alias("score"))
    start, *weights = fit_logistic(held[:, 1:], held[:, 0])
    names = ("weight", "density", "heaviest")
    logit = sum((F.col(f"f.{name}") * w for name, w in zip(names, weights, strict=True)), F.lit(start))
    return documents.select("doc_id", measured(F.col("text"), lexicon, exceptions).alias("f")).select(
        "doc_id", (1 / (1 + F.exp(-logit))).alias("score"))
