"""Preparing a corpus for training, stage by stage.

Documents that fail the quality rules go; lines that an earlier document holds
go; one document of each group of near duplicates stays; sources are mixed to
their weights; the texts become token ids.  Each stage is written as Parquet
before the next one reads it, so a lost stage is not computed again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, jobs, lines, mixing, quality, simhash
from strata.session import new_work_dir

# Words whose ids are looked up rather than worked out.  The table passes through the driver; its size changes only the speed.
FREQUENT_WORDS = 200_000


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Only documents that pass the quality policy."""
    return quality.reject(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the lines that an earlier document holds; texts left without a line's content go."""
    kept = lines.drop_repeated(docs).where((F.col("n_dropped") == 0) | F.col("kept").rlike(r"[^\x20\x09-\x0D]"))
    changed = {"text": F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("row.text")),
               "n_chars": F.when(F.col("n_dropped") > 0, F.length("kept")).otherwise(F.col("row.n_chars"))}
    return kept.select(*[changed.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(docs, shingle_words=3, max_bits=2)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The words that the mix takes of each document."""
    return mixing.mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ``ids``, with hashes of the ids and of the text decoded from them."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    return jobs.hashed_tokens(bpe.encode(docs, ranks, FREQUENT_WORDS), ranks, "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("source mixing", source_mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
