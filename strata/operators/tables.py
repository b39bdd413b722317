"""Table sinks: replace, insert-overwrite, save modes, in-place rewrites, upserts.

Tables are catalog tables in Parquet (the format is a parameter).  Parquet
overwrites are not atomic: a failure part-way through a replace can leave
the table empty, so in-place rewrites store their result as a second table
first, which then takes the original's name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def _partitioned(writer, partition_by: str | Sequence[str] | None):
    if not partition_by:
        return writer
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    cols = [c for c in cols if c]
    return writer.partitionBy(*cols) if cols else writer


def save_table(df: DataFrame, name: str, mode: str = "overwrite",
               partition_by: str | Sequence[str] | None = None, fmt: str = "parquet") -> None:
    """Save under a mode: overwrite, append, ignore or error (if the table exists)."""
    if mode.lower() not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    writer = _partitioned(df.write.mode(mode.lower()).format(fmt), partition_by)
    writer.saveAsTable(name)


def replace_table(df: DataFrame, name: str, partition_by: str | Sequence[str] | None = None,
                  fmt: str = "parquet") -> None:
    """Create or replace a table's rows and schema from ``df``.

    An empty partition column means unpartitioned.  The whole table is
    replaced, not only the partitions ``df`` touches.
    """
    save_table(df, name, "overwrite", partition_by, fmt)


def insert_overwrite(df: DataFrame, name: str) -> None:
    """Replace all rows of an existing table, keeping its schema.

    Columns are matched by position and cast to the table's types.
    """
    df.write.option("partitionOverwriteMode", "static").insertInto(name, overwrite=True)


def _staging_name(name: str) -> str:
    return f"{name.rstrip('`')}__staging_{uuid.uuid4().hex[:8]}`" if name.endswith("`") \
        else f"{name}__staging_{uuid.uuid4().hex[:8]}"


def rewrite_in_place(spark: SparkSession, name: str, transform: Callable[[DataFrame], DataFrame],
                     partition_by: str | Sequence[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a table, transform it and store the result under the same name.

    ``partition_by`` defaults to the table's own partition columns.
    """
    if partition_by is None:
        partition_by = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    replace_read_table(transform(spark.table(name)), name, partition_by, fmt)
    return spark.table(name)


def replace_read_table(df: DataFrame, name: str, partition_by: str | Sequence[str] | None = None,
                       fmt: str = "parquet") -> None:
    """Replace a table by rows that were computed from it.

    Spark cannot overwrite a table it is reading, so the rows are written once
    to a second table, which takes the first one's name when it is complete.
    After a failure between the two steps the rows are found under the
    second name, ``{name}__staging_...``.
    """
    spark, staged = df.sparkSession, _staging_name(name)
    replace_table(df, staged, partition_by, fmt)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {name}")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        # The catalog still knows the partitions by the folders of the second name.
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def fill_table(spark: SparkSession, source: str, transform: Callable[[DataFrame], DataFrame],
               target: str | None = None, mode: str = "overwrite",
               partition_by: str | Sequence[str] | None = None) -> DataFrame:
    """Run a user transform over a table: into ``target``, or in place without one."""
    if target is None or target == source:
        return rewrite_in_place(spark, source, transform, partition_by)
    save_table(transform(spark.table(source)), target, mode, partition_by)
    return spark.table(target)


# ---------------------------------------------------------------- upserts

PART_COLUMN = "_part"


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """A hash bucket of the key columns: the default layout of keyed tables."""
    return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(buckets)).cast("int")


BUCKETS_PROPERTY = "strata.buckets"
ROWS_PROPERTY = "strata.rows"


def table_buckets(spark: SparkSession, name: str) -> int:
    """How many hash buckets a keyed table was created with."""
    return int(spark.sql(f"SHOW TBLPROPERTIES {name} ('{BUCKETS_PROPERTY}')").first()["value"])


def _rows_held(spark: SparkSession, name: str) -> tuple[int, int]:
    """Rows of a keyed table in added batches and in buckets, as noted with the table; counted if they never were."""
    noted = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(ROWS_PROPERTY)
    if noted:
        added, settled = noted.split(",")
        return int(added), int(settled)
    waiting = F.col(PART_COLUMN) < 0
    return tuple(spark.table(name).agg(F.count_if(waiting), F.count_if(~waiting)).first())


def _note_rows(spark: SparkSession, name: str, added: int, settled: int) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{ROWS_PROPERTY}' = '{added},{settled}')")


def create_keyed_table(spark: SparkSession, name: str, schema: T.StructType,
                       part_type: T.DataType = T.IntegerType(), buckets: int | None = None) -> None:
    """An empty table laid out in partitions by a value derived from its key.

    Upserts then rewrite only the partitions a batch touches.  ``buckets``
    (default: the session's shuffle partitions) is kept with the table: a key
    must hash to the same bucket for as long as the table lives, whatever
    lands later and on whichever cluster.  Choose it for the table's final size.
    """
    empty = spark.createDataFrame([], schema).withColumn(PART_COLUMN, F.lit(None).cast(part_type))
    replace_table(empty, name, partition_by=PART_COLUMN)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}')")


def batch_winners(batch: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``, then by every column as a tie-break.

    The full tie-break makes the choice deterministic, so applying the same
    batch again picks the same row.
    """
    tiebreak = [F.col(f"`{f.name}`").desc_nulls_last() for f in batch.schema.fields
                if not isinstance(f.dataType, T.MapType)]
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order, *tiebreak)
    return batch.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def upsert(spark: SparkSession, name: str, batch: DataFrame, keys: Sequence[str],
           replaces: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
           order: Sequence[Column] | None, partition: Column) -> None:
    """Merge ``batch`` into a keyed table in place, in one write.

    Within the batch the first row per key by ``order`` competes (``order``
    None means the batch already has one row per key).  A new key is
    inserted; an existing row is replaced when ``replaces(new, old)`` is
    true, where ``new(c)`` and ``old(c)`` give the batch's and the stored
    row's column ``c``.  ``partition`` computes a row's partition from its
    key columns.  Only the partitions the batch touches are read (the scan is
    pruned to them) and rewritten (dynamic partition overwrite), so a small
    batch costs little however large the table is.  Keys match null-safely.
    """
    table_cols = [c for c in spark.table(name).columns if c != PART_COLUMN]
    rows = batch.select(*table_cols)
    winners = rows if order is None else batch_winners(rows, keys, order)
    winners = winners.withColumn(PART_COLUMN, partition).persist()
    try:
        # At most one value per table partition: bounded by the layout, not the data.
        touched = [r[0] for r in winners.select(PART_COLUMN).distinct().collect()]
        if not touched:
            return
        current = spark.table(name).filter(F.col(PART_COLUMN).isin(touched))
        _merge_into(spark, name, current, winners, keys, table_cols, replaces)
    finally:
        winners.unpersist()


def _merge_into(spark: SparkSession, name: str, current: DataFrame, winners: DataFrame,
                keys: Sequence[str], table_cols: Sequence[str], replaces) -> None:
    cond = F.col(f"old.{PART_COLUMN}") == F.col(f"new.{PART_COLUMN}")
    for k in keys:
        cond = cond & F.col(f"old.`{k}`").eqNullSafe(F.col(f"new.`{k}`"))
    joined = (current.withColumn("_present", F.lit(True)).alias("old")
              .join(winners.withColumn("_present", F.lit(True)).alias("new"), cond, "full_outer"))

    def new(c: str) -> Column:
        return F.col(f"new.`{c}`")

    def old(c: str) -> Column:
        return F.col(f"old.`{c}`")

    has_new = new("_present").isNotNull()
    take_new = has_new & (old("_present").isNull() | replaces(new, old))
    merged = joined.select(
        *[F.when(has_new, new(c)).otherwise(old(c)).alias(c) if c in keys
          else F.when(take_new, new(c)).otherwise(old(c)).alias(c) for c in table_cols],
        F.when(has_new, new(PART_COLUMN)).otherwise(old(PART_COLUMN)).alias(PART_COLUMN))
    # Each partition's rows meet in one task (large ones are split again), so it gets few files.
    _overwrite_partitions(spark, name, merged.hint("rebalance", PART_COLUMN))


def _overwrite_partitions(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Replace the partitions of a table that ``rows``, in the table's column order, belong to."""
    # Dynamic overwrite stages the new partitions and swaps them in at commit,
    # so the job may read the partitions it replaces.  Spark's check for
    # overwriting a table that is being read consults the session setting,
    # so it is set around this write.
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        rows.write.option("partitionOverwriteMode", "dynamic").insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, previous)


def add_changes(spark: SparkSession, name: str, batch: DataFrame, number: int, keys: Sequence[str], order: Sequence[Column]) -> None:
    """Add a batch to a table of hash buckets whose current row per key is the first by ``order``.

    A batch with keys from all over the table would rewrite it whole.  So its
    rows are stored as a partition of their own, next to the buckets, until such
    partitions hold as many rows as the buckets do; then ``settle_changes``
    merges them all at once.  All rewrites together thus stay in proportion to
    the rows added, however many batches bring them.  The numbers of rows are
    noted with the table, so that a batch costs the same however many came
    before it.  Adding the batch with the same ``number`` again replaces it.  Call ``settle_changes`` before the table
    is read, and before numbers start anew.
    """
    columns = [c for c in spark.table(name).columns if c != PART_COLUMN]
    added, settled = _rows_held(spark, name)
    _overwrite_partitions(spark, name, batch.select(*columns, F.lit(-1 - number).alias(PART_COLUMN)))
    added += spark.table(name).where(F.col(PART_COLUMN) == -1 - number).count()
    if added >= settled:
        settle_changes(spark, name, keys, order)
    else:
        _note_rows(spark, name, added, settled)


def settle_changes(spark: SparkSession, name: str, keys: Sequence[str], order: Sequence[Column]) -> None:
    """Merge all added batches into the buckets: one row per key, the first by ``order``, then by every column."""
    waiting = [r[0] for r in spark.table(name).where(F.col(PART_COLUMN) < 0).select(PART_COLUMN).distinct().collect()]
    if not waiting:
        return
    rows = spark.table(name).withColumn(PART_COLUMN, key_bucket(keys, table_buckets(spark, name)))
    # Ranked and written where the bucket's rows have met: one shuffle.
    _overwrite_partitions(spark, name, batch_winners(rows.repartition(PART_COLUMN), [PART_COLUMN, *keys], order))
    # After a failure before this step the batches are merged again, with the same result.
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(f"PARTITION ({PART_COLUMN} = {part})" for part in waiting))
    _note_rows(spark, name, 0, spark.table(name).count())


def read_keyed_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).drop(PART_COLUMN)
