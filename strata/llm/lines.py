"""Dropping lines that an earlier document already holds.

The keys seen so far live in sorted runs of line hashes with the first document
that holds each.  Documents come in batches of ascending ``doc_id``: a batch's
keys are merge-anti-joined with the runs, and those that are new form a run of
their own.  When a level has enough runs they are merged into one run of the
next level, so a key is rewritten only a few times however many batches come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import new_work_dir

LAST = 2**63 - 1
SPACES = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), CAPITALS, SMALL)


def line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    """``doc``, ``body`` (a hash of the text), ``place`` and two hashes of each line's key, short keys left out."""
    lines = documents.select("doc", "body", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keyed = lines.select("doc", "body", "place", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    return keyed.select("doc", "body", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


class Runs:
    """Levelled sorted runs of line hashes under one folder."""

    def __init__(self, spark, folder: str, fanout: int = 4):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        run.sortWithinPartitions("h1", "h2").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def read(self) -> DataFrame | None:
        paths = [path for level in self.levels for path in level]
        return self.spark.read.parquet(*paths) if paths else None

    def add(self, hashes: DataFrame) -> None:
        """Add the keys of a batch whose documents all come after those of earlier batches."""
        own = hashes.groupBy("h1", "h2").agg(F.min("doc").alias("owner"))
        seen = self.read()
        self._write(own if seen is None else own.join(seen.hint("merge"), ["h1", "h2"], "left_anti"), 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self.spark.read.parquet(*full).repartition("h1", "h2"), level + 1)
            level += 1


def drop_repeated(documents: DataFrame, min_chars: int = 10, batches: int = 3, fanout: int = 3) -> DataFrame:
    """Every row of ``documents`` as ``row``, with ``n_lines``, ``n_dropped`` and its ``kept`` text.

    A line whose key has at least ``min_chars`` code points stays only in the
    smallest ``doc_id`` that holds the key; other lines stay.  Rows that share a
    ``doc_id`` count as one document, as do rows without one, which come last.
    A null or empty text is one empty line.  An empty table gives an empty one.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = documents.select(F.struct("*").alias("row")).select(
        "row", F.coalesce(F.col("row.doc_id"), F.lit(LAST)).alias("doc"), text.alias("text"), F.xxhash64(text).alias("body"))
    cuts = rows.select(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    runs = Runs(spark, new_work_dir(spark, "line-runs"), fanout)
    edges = [None, *sorted(set(cuts)), None]
    for low, high in zip(edges, edges[1:], strict=False):
        batch = rows
        if low is not None:
            batch = batch.where(F.col("doc") > low)
        if high is not None:
            batch = batch.where(F.col("doc") <= high)
        runs.add(line_hashes(batch, min_chars))
    elsewhere = (line_hashes(rows, min_chars).join(runs.read(), ["h1", "h2"]).where("doc != owner")
                 .groupBy("doc", "body").agg(F.collect_set("place").alias("dropped")))
    lines = F.split("text", "\n")
    marked = rows.join(elsewhere, ["doc", "body"], "left").select(
        "row", lines.alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return marked.select("row", F.size("lines").cast("bigint").alias("n_lines"), F.size("dropped").cast("bigint").alias("n_dropped"),
                         F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n").alias("kept"))
