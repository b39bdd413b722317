"""Document operators against plain Python, on small rows with odd ones among them."""

import hashlib
import os

import plain
import pytest
from pyspark.sql import functions as F

from strata.llm import bpe, language, lines, mixing, pii, pseudo_likelihood, quality, simhash, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, words string, body int, size int, fingerprint string"
PROSE = "The quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree by the river"
SHARED = "This line of text is found in several documents"
# Made-up texts; the addresses and numbers in them belong to nobody.
TEXTS = [
    None, "", " \n\t\x0b ", "word", PROSE, PROSE, PROSE + " tonight", f"{SHARED}\nfirst\n{SHARED}", f"own line\n  {SHARED.upper()} \nshort",
    "a b c d e " * 40, "x " * 3000 + "end", "one.two.three@mail.example.com and _x@y.example wrote from 10.0.0.1, 300.1.1.1 or 1.2.3.4.5",
    "call +1 (555) 010-9999 4111111111111111 now, card 4111-1111 1111-1111, +12 34", "ünïcode Straße 日本語 текст 😀 'll we've 12345   tail  ",
    "#### $$$$ %%%% &&&& **** <<<< >>>> |||| #### ####", "same same same same other other other other third third third third",
    "lorem ipsum dolor\x1csit", "\n\n\n", "k" * 300,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 4 else "en", None if i % 7 == 6 else f"s{i % 3}", len(t or ""), "r", "w", 1, 2, "f") for i, t in enumerate(TEXTS)]
    rows += [rows[7], rows[7], (None, PROSE, "en", "s0", 9, "r", "w", 1, 2, "f"), (None, None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def pairs(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def in_order(rows):
    return sorted(rows, key=repr)


def test_quality_ledger(docs, empty):
    got = quality.ledger(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", ~quality.passes(1))
    assert in_order(map(tuple, got.collect())) == in_order((d, *plain.quality(t)) for d, t in pairs(docs))
    assert quality.ledger(empty).count() == 0


def test_quality_rejection_keeps_columns(docs):
    kept = quality.reject(docs)
    assert kept.schema == docs.schema
    texts = {r["text"] for r in kept.collect()}
    assert PROSE in texts and not texts & {None, "", TEXTS[9], TEXTS[14], TEXTS[15]}


def test_quality_ablations_count_rejections(docs):
    ledger = quality.ledger(docs)
    failures = [r["failures"] for r in ledger.collect()]
    for row in quality.ablations(ledger).collect():
        bit = quality.rule_mask([row["rule"]])
        assert (row["failed"], row["rejected_alone"]) == (sum(f & bit > 0 for f in failures), sum(f == bit for f in failures))


def test_repeated_lines(docs, empty):
    for batches, fanout in ((1, 3), (5, 2)):
        got = lines.drop_repeated(docs, batches=batches, fanout=fanout).select("row.doc_id", "n_lines", "n_dropped", "kept").collect()
        want = [(d, *r) for (d, _), r in zip(pairs(docs), plain.repeated_lines(pairs(docs)), strict=True)]
        assert in_order(map(tuple, got)) == in_order(want)
    assert lines.drop_repeated(empty).count() == 0


def test_near_duplicate_groups(docs, empty):
    prints = [(d, plain.fingerprint(t)) for d, t in pairs(docs)]
    want = [(d, f - (f >> 63 << 64), c) for (d, f), c in zip(prints, plain.components(prints), strict=True)]
    assert in_order(map(tuple, simhash.near_duplicates(docs).collect())) == in_order(want)
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("crowd", [1, 4, 64])
def test_links_join_all_close_fingerprints(spark, max_bits, crowd):
    import random

    rng, base = random.Random(5), [0, 2**64 - 1, 0x1234567890ABCDEF]
    prints = {b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base for _ in range(60)} | set(base)
    signed = lambda f: f - (f >> 63 << 64)
    links = simhash.links(spark.createDataFrame([(signed(f),) for f in prints], "fingerprint bigint"), max_bits, crowd=crowd)
    from strata.operators.components import connected_components
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    order = sorted(prints)
    want = plain.components([(i, f) for i, f in enumerate(order)], max_bits)
    groups = lambda labels: {frozenset(i for i, x in enumerate(labels) if x == label) for label in labels}
    assert groups([got.get(signed(f), signed(f)) for f in order]) == groups(want)


def test_keep_first_of_each_group(docs):
    kept = simhash.keep_first(docs)
    assert kept.schema == docs.schema
    groups = {r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert in_order(r["doc_id"] for r in kept.collect()) == in_order(groups)


def test_personal_data(docs, empty):
    got = pii.detect(docs).select("doc_id", "base", "spans").collect()
    assert in_order((r["doc_id"], [tuple(s) for s in r["base"]]) for r in got) == in_order((d, plain.personal(t)) for d, t in pairs(docs))
    assert all(set(r["base"]) <= set(r["spans"]) for r in got)
    assert pii.detect(empty).count() == 0


def test_personal_data_that_runs_into_its_neighbour_is_learnt(spark):
    # Made-up numbers; the last text's card hides its phone number from the strict pattern.
    rows = [(i, f"text {i} call +1 (555) 010-{1000 + i} soon") for i in range(300)] + [(999, "so call +1 (555) 010-9999 4111111111111111 here")]
    found = pii.detect(spark.createDataFrame(rows, "doc_id bigint, text string"))
    text = found.where("doc_id = 999").select(pii.listed("base"), pii.listed("spans")).first()
    assert text[0] == "" and "phone:8:25" in text[1]
    redacted = pii.redact(F.lit("a b@c.de f"), F.expr("array(named_struct('start', 2, 'kind', 0, 'end', 8))"))
    assert spark.range(1).select(redacted).first()[0] == "a [email] f"


def test_phone_numbers_in_national_form(spark):
    # Made-up numbers in both forms, among dates and amounts.
    forms = ["reach us at (555) 010-{} today", "please call 555-010-{} today", "call +1 (555) 010-{} soon", "on 2024-01-15 it sold 12 345 {} pieces"]
    rows = [(i, forms[i % 4].format(1000 + i)) for i in range(400)]
    found = pii.detect(spark.createDataFrame(rows, "doc_id bigint, text string")).select("doc_id", pii.listed("spans")).collect()
    assert all(text == ["phone:12:26", "phone:12:24", "phone:5:22", ""][i % 4] for i, text in found)


def test_mix_meets_targets(docs, empty):
    plan = mixing.plan(docs, block_words=4).select("doc_id", "size", "target", "source_size", mixing.taken_words().alias("taken")).collect()
    assert in_order((r["doc_id"], r["size"]) for r in plan) == in_order((d, len(plain.WORD.findall(t or ""))) for d, t in pairs(docs))
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in plan)
    for target in {r["target"] for r in plan}:
        assert abs(sum(r["taken"] for r in plan if r["target"] == target) - target) <= 8
    again = mixing.plan(docs.repartition(7), block_words=4).select("doc_id", "size", "target", "source_size", mixing.taken_words())
    assert in_order(map(tuple, again.collect())) == in_order(map(tuple, plan))
    assert mixing.plan(empty).count() == 0


def test_mix_plans_repeated_rows_without_words(spark):
    rows = [(1, "", "a"), (1, "", "a"), (None, None, "a"), (None, None, "a"), (2, PROSE, "a"), (2, PROSE, "a")]
    plan = mixing.plan(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), block_words=4)
    assert in_order(r["doc_id"] for r in plan.collect()) == in_order(r[0] for r in rows)


def test_source_targets_reshare_what_is_too_much():
    assert mixing.source_targets({"a": 10, "b": 90, None: 110}) == {"a": 20, "b": 180, None: 115}


def test_mixed_texts_hold_the_taken_words(docs):
    taken = sum(r[0] for r in mixing.plan(docs, block_words=4).select(mixing.taken_words()).collect())
    mixed = mixing.mix(docs, block_words=4)
    assert mixed.schema.fieldNames() == docs.schema.fieldNames()
    assert sum(len(plain.WORD.findall(r["text"])) for r in mixed.collect()) == taken


def test_tokens_match_and_decode(docs, empty):
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = bpe.SPLIT_PATTERN.removeprefix("(?U)")
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for frequent in (3, 1000):
        got = bpe.decode(bpe.encode(docs, ranks, frequent), ranks).collect()
        want = [(d, library.encode_ordinary(t or ""), hashlib.sha256((t or "").encode()).hexdigest()) for d, t in pairs(docs)]
        assert in_order((r["doc_id"], r["ids"], hashlib.sha256(bytes(r["data"])).hexdigest()) for r in got) == in_order(want)
    assert bpe.encode(empty, ranks).count() == 0


def test_toxicity_on_held_out_texts(spark, docs, empty):
    # Made-up sentences around two invented insults.
    insults = ["you total grobnak", "such a flimwit again"]
    rows = [(i, f"{PROSE.split()[i % 20]} {insults[i % 2] if i % 3 == 0 else 'all is well'} said number {i}") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.score(table, labels, F.col("doc_id") < 200).collect()}
    assert all((got[i] >= 0.3) == (i % 3 == 0) for i in range(200, 300))
    folded = spark.createDataFrame([(1, "what a GR0BNАK"), (2, None), (3, "")], "doc_id bigint, text string")
    scores = toxicity.score(table.unionByName(folded.withColumn("doc_id", F.col("doc_id") + 1000)), labels).where("doc_id > 1000")
    assert [r["score"] >= 0.3 for r in scores.orderBy("doc_id").collect()] == [True, False, False]
    assert toxicity.score(docs, labels.limit(0)).count() == docs.count() and toxicity.score(empty, labels).count() == 0


def test_exception_phrases_count_nothing():
    machine = toxicity.automaton({"trash": 3.0})
    assert toxicity.features("the trash can is full", machine)[0] == 0
    assert toxicity.features("you are trash", machine)[0] > 0


def test_exception_phrases_hide_nothing_around_them():
    machine = toxicity.automaton({"trash": 3.0, "idiot": 2.0, "idi": 1.0})
    heaviest = lambda text: toxicity.features(text, machine)[2]
    assert [heaviest(t) for t in ("you are white trash", "white trash bags", "the trash can idiot", "idiot trash can")] == [3.0, 3.0, 2.0, 2.0]
    assert [heaviest(t) for t in ("a white trash bag", "trash can trash can", "idiom")] == [0.0, 0.0, 1.0]


def test_digit_one_stands_for_i_and_l():
    # Made-up disguises; the third has a Cyrillic letter for l.
    machine = toxicity.automaton({"clown": 3.0, "loser": 3.0, "idiot": 3.0})
    for text in ("a c1own", "1oser", "ӏoser", "what an 1d1ot", "Clown", "LOSER"):
        assert toxicity.features(text, machine)[2] == 3.0
    assert toxicity.features("the c1own fish", machine)[0] == 0


def test_language_on_held_out_texts(spark, docs, empty):
    # Invented syllables stand for two languages.
    import random

    rng = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi", "nu"], "bb": ["stra", "überg", "chen", "pfe"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(30))
    rows = [(i, text("aa" if i % 2 else "bb"), "aa" if i % 2 else "bb") for i in range(200)] + [(900, None, None), (901, "123 !", "aa"), (902, "", "bb")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(table, F.col("doc_id") < 150).collect()}
    assert all(got[i][0] == ("aa" if i % 2 else "bb") for i in range(150, 200))
    assert [got[i] for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert language.identify(empty).count() == 0


def test_likelihood_prefers_texts_like_the_corpus(spark, docs, empty):
    rows = [(i, " ".join(PROSE.split()[i % 5:] * 6)) for i in range(400)] + [(1000, " ".join(sorted(PROSE.split() * 6))), (1001, None)]
    got = {r["doc_id"]: r for r in pseudo_likelihood.score(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[1]["score"] > got[1000]["score"] and got[1]["n_tokens"] == len(PROSE.split()[1:]) * 6
    assert (got[1001]["n_tokens"], got[1001]["log_likelihood"], got[1001]["score"]) == (0, 0.0, None)
    assert pseudo_likelihood.score(docs).count() == docs.count() and pseudo_likelihood.score(empty).count() == 0


def test_likelihood_learns_from_every_position():
    import numpy as np

    documents = [bytes(range(n)) for n in (0, 1, 2, 5, 33, 50)]
    for at_once in (4, 1000):
        seen = [pair for turn in range(3) for near, own in pseudo_likelihood.windows(documents, turn, 3, at_once)
                for pair in zip(map(tuple, near.tolist()), own.tolist(), strict=True)]
        want = [pair for d in documents for pair in zip(map(tuple, pseudo_likelihood.contexts(np.frombuffer(d, "u1")).tolist()), d, strict=True)]
        assert sorted(seen) == sorted(want)


def test_likelihood_learns_from_short_texts(spark):
    rows = [(i, "good morning dear reader") for i in range(20_000)] + [(99_999, "reader morning good dear")]
    got = {r["doc_id"]: r["score"] for r in pseudo_likelihood.score(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[1] > -2 and got[1] > got[99_999] + 1


def test_likelihood_tells_rare_words_from_made_up_ones(spark):
    # Invented words: the corpus holds each of a thousand often, but those of the last text only there.
    import random

    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bdfgklmnpr" for b in ("ala", "emi", "osu", "uro", "ine") for c in ("", "n", "s", "t", "ka", "lo", "mi", "nu", "re", "so",
                                                                                                "den", "fer", "gal", "hit", "jor", "kem", "lum", "mos", "nip", "pur")]
    rows = [(i, " ".join(rng.choices(words, k=60))) for i in range(600)] + [(999, " ".join(f"x{w}" for w in rng.choices(words, k=60)))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: r["score"] for r in pseudo_likelihood.score(table).collect()}
    assert min(got[i] for i in range(600)) > got[999] + 1

    known = pseudo_likelihood.vocabulary(table)
    assert len(known.own) + len(known.counts) == len(words)
    every = spark.createDataFrame([(0, w) for w in {w for _, text in rows for w in text.split()}], "doc_id bigint, text string")
    shares = pseudo_likelihood.tokenise(every, known).groupBy("tokens").agg(F.sum(F.exp("within"))).collect()
    assert all(r[1] == pytest.approx(1) for r in shares)
