"""Phrases, tokenizer ids and periodic runs against plain versions, on small rows with odd ones among them."""

import os
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from strata.llm import merge_tree, periods, phrases

SCHEMA = "doc_id bigint, text string, lang string, phrase string, a int, n int, runs string, ids string, decoded string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, texts):
    """Made-up texts, some repeated, with columns whose names clash with those of the results."""
    rows = [(i, text, [None, "en", "de", ""][i % 4], "p", 1, 2, "r", "i", "d") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None,) * 9], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["New", "York", "city", "of", "the", "é\x1fx", "naïve", "\x01"]
    drawn = ["".join(rng.choice(words) + rng.choice([" ", "  ", "\t", ", ", "\n", " "]) for _ in range(rng.randrange(60))) for _ in range(150)]
    return [None, "", " \t\n", "New York. New\x0bYork", "one " * 500, *drawn]


def plain_collocations(rows, top, longest, least, percent):
    counts, totals = {}, Counter()
    for text, lang in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals["und" if lang is None else lang] += len(words)
            for size in range(1, longest + 1):
                found.update(zip(*[words[i:] for i in range(size)], strict=False))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in frequent.items():
            inside = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= percent * a for b in inside):
                continue
            score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def test_collocations(spark, texts):
    docs = frame(spark, texts)
    rows = [tuple(r) for r in docs.select("text", "lang").collect()]
    for top, longest, least, bits in ((2000, 4, 5, 20), (7, 3, 12, 15)):
        got = phrases.collocations(docs, top, longest, least, 80, bits).collect()
        assert got and sorted(map(tuple, got)) == plain_collocations(rows, top, longest, least, 80)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_equal_fingerprints_dont_mix_counts(spark, texts, monkeypatch):
    """With only a few different fingerprints, nearly all phrases collide."""
    monkeypatch.setattr(phrases, "_mixed", lambda hashes: hashes % 5)
    docs = frame(spark, texts)
    rows = [tuple(r) for r in docs.select("text", "lang").collect()]
    assert sorted(map(tuple, phrases.collocations(docs, least=5, bits=15).collect())) == plain_collocations(rows, 2000, 4, 5, 80)


def test_passes_leave_no_shuffle_files(spark, texts):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    held = lambda: {name for name in (file.getName() for file in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(blocks.getAllFiles()))
                    if name.startswith("shuffle_")}
    before = held()
    phrases.collocations(frame(spark, texts), least=5, bits=15)
    assert held() <= before


def test_all_parts_of_a_language_are_ranked_together(spark):
    """Phrases of one language, more than are asked for, with scores that only all of them put in order."""
    rows = [(i, f"a{i} b{i}\n" * (5 + i % 7) + f"a{i}\n" * (i % 11), "en") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = phrases.collocations(docs, 40, least=5, bits=15)
    assert sorted(map(tuple, got.collect())) == plain_collocations([r[1:] for r in rows], 40, 4, 5, 80)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokenizer_ids(spark, texts, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    vocabulary = merge_tree.read_vocabulary(tokenizer)
    docs = frame(spark, [*texts, "it's 12345 日本語 текст 😀  x", "a<|endoftext|>\n\n b <|endoftext|>", "ab" * 50_000, "\r\n  'll"])
    encoded = merge_tree.encode(docs, vocabulary)
    want = {(i, text): library.encode(text or "", add_special_tokens=False).ids for i, text in docs.select("doc_id", "text").collect()}
    got = merge_tree.decode(encoded, vocabulary).collect()
    assert sorted(map(repr, ((r["doc_id"], r["ids"], r["decoded"]) for r in got))) == sorted(
        map(repr, [(i, ids, library.decode(ids, skip_special_tokens=False)) for (i, _), ids in want.items()] + [(0, [], "")]))
    assert merge_tree.encode(docs.limit(0), vocabulary).count() == 0


def test_an_encoder_goes_through_the_vocabulary_once(tokenizer):
    class Pieces(dict):
        reads = 0

        def items(self):
            self.reads += 1
            return super().items()

    vocabulary = merge_tree.read_vocabulary(tokenizer)
    pieces = Pieces(vocabulary.pieces)
    merge_tree.Encoder(merge_tree.Vocabulary(pieces, vocabulary.joins, vocabulary.special))
    assert pieces.reads == 1


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repeating(rng):
    letters = rng.choice(["a", "ab", "ab", "abc", "abcdefghijklmnop"])
    words = [rng.choice(letters) for _ in range(rng.randrange(130))]
    for _ in range(rng.randrange(4)):
        if len(words) > 4:
            period, start = rng.randint(1, len(words) // 4), rng.randrange(len(words))
            for i in range(start + period, min(len(words), start + rng.randint(1, 7 * period))):
                words[i] = words[i - period]
    return " ".join(words)


def test_periodic_runs(spark, texts):
    rng = random.Random(3)
    docs = frame(spark, [*texts, *[repeating(rng) for _ in range(600)], "x  y " * 30_000])
    got = periods.periodic_runs(docs).withColumn("best", periods.strongest()).collect()
    text_of = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    assert len(got) == docs.count()
    for row in got:
        words = WORD.findall(text_of[row["doc_id"]] or "")
        runs = [(0, 60_000, 2)] if len(words) == 60_000 else plain_runs(words)
        assert [tuple(run) for run in row["runs"]] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(word for i, word in enumerate(words) if i not in repeated)
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)
        assert (row["best"] and tuple(row["best"])) == best
    assert periods.periodic_runs(docs.limit(0)).count() == 0
    assert periods.periodic_runs(docs.select(F.lit("x").alias("doc_id"), "text").limit(1)).first()["doc_id"] == "x"


def test_a_portion_of_texts_may_end_with_the_batch(spark):
    text = " ".join(map(str, range(periods.CHUNK_WORDS)))
    found = periods.periodic_runs(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    assert [(r.doc_id, r.runs, r.collapsed == text) for r in found] == [(1, [], True)]
