"""The corpus operators as jobs: functions of a session and a folder of tables.

The folder holds ``documents``, ``labels`` and ``embeddings`` as Parquet.  Jobs
return one row per document unless said otherwise, with hashes in place of long
results, so that two runs are easily compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    bpe,
    language,
    lines,
    merge_tree,
    mixing,
    neighbours,
    periods,
    phrases,
    pii,
    pseudo_likelihood,
    quality,
    simhash,
    toxicity,
)

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _turn(of: int) -> Column:
    """A fold of a document by its id, from 0 on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts per kind and all spans."""
    found = pii.detect(_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{kind}") for k, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.listed("base"), 256).alias("base_sha256"), pii.listed("spans").alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    return mixing.plan(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", mixing.taken_words().alias("taken"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learnt without the held-out quarter."""
    held_out = _turn(4) == 2
    scored = toxicity.score(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document fits the corpus: its masked pseudo-likelihood."""
    return pseudo_likelihood.score(_table(spark, folder, "documents"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measurements, failed rules and verdict."""
    return quality.ledger(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(1)).alias("base_failed"), quality.passes(2).alias("kept"), "failures")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_ids(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Each document's tokens and the text decoded from them, as hashes.

    ``vocabulary`` is a rank file; by default the one for many languages in ``$TOKENIZER_DIR``.
    """
    ranks = bpe.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return hashed_tokens(bpe.encode(_table(spark, folder, "documents"), ranks), ranks)


def hashed_tokens(encoded: DataFrame, ranks: dict[bytes, int], *more: str) -> DataFrame:
    """The number of ids, and hashes of the ids and of the bytes they decode to; then the columns ``more``."""
    return bpe.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"), *more)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt without the held-out fifth."""
    held_out = _turn(5) == 0
    found = language.identify(_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines, those dropped because an earlier document holds them, and the rest as a hash."""
    return lines.drop_repeated(_table(spark, folder, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def tokenizer_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Each document's tokens by a tokenizer file and the text decoded from them, as hashes.

    By default the file is the byte-level one in ``$TOKENIZER_DIR``.
    """
    vocabulary = merge_tree.read_vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    encoded = merge_tree.encode(_table(spark, folder, "documents"), vocabulary)
    return merge_tree.decode(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Each document's strongest run of repeated words, with hashes of all runs and of the text without the repeats."""
    listed = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return periods.periodic_runs(documents).select("*", periods.strongest().alias("run")).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "run.start", "run.length", "run.period",
        F.expr("1000 * run.length DIV run.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
