"""The corpus pipeline from stored documents to token ids."""

import os

import tiktoken

import corpus_pipeline
from strata.llm import bpe, jobs


def test_every_stage_takes_effect(spark, tmp_path):
    clean = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(12)]
    shared = "a line that two documents hold"
    texts = [*clean, clean[0], clean[1] + "\n" + shared, clean[2].replace("w2x7", "other") + "\n" + shared, "too short", None, "$ # % " * 30]
    rows = [(i, text, "en", f"s{i % 2}", len(text or ""), "extra") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, row string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    stages = {name: stage for name, stage in corpus_pipeline.STAGES}

    kept = stages["quality rules"](spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(15))
    cleaned = {r["doc_id"]: r for r in stages["line dedup"](spark, kept, str(tmp_path)).collect()}
    assert 12 not in cleaned and cleaned[13]["text"] == shared and cleaned[14]["n_chars"] == len(cleaned[14]["text"])
    single = stages["near-duplicate removal"](spark, kept, str(tmp_path))
    assert single.schema == docs.schema and 12 not in {r["doc_id"] for r in single.collect()}
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert out and all(r["n_tokens"] == len(r["ids"]) > 0 for r in out)

    # The ids stand for the words that the mix takes of each document.
    mixed = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        mixed = stage(spark, mixed, str(tmp_path))
    encoding = tiktoken.Encoding("ranks", pat_str=r"\s|\S+", special_tokens={}, mergeable_ranks=bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)))
    assert sorted((r["doc_id"], encoding.decode(r["ids"])) for r in out) == sorted((r["doc_id"], r["text"]) for r in mixed.collect())


def test_empty_table(spark, tmp_path):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"] and out.count() == 0
