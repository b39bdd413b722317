"""Running aggregates that stay distributed when one key is very large.

A running total per key is normally a window partitioned by the key, which
puts every row of a key in one task.  Here the rows are range-partitioned by
(key, order), so a hot key spreads over many tasks; each task computes the
running value within its slice, and a small table of per-slice totals gives
every slice the value carried in from the slices before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_root

_AGGS = {
    "sum": (F.sum, lambda a, b: a + b),
    "max": (F.max, lambda a, b: F.greatest(a, b)),
}


def running_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       values: Sequence[tuple[str | Column, str, str]],
                       partitions: int | None = None) -> DataFrame:
    """Add running aggregates, each ``(value, out, agg)``.

    ``out`` is ``agg`` ('sum' or 'max') of ``value`` over the key's rows up to
    and including each row, ordered by ``order`` (which must make rows unique
    within a key).  Nulls are ignored (a running sum over only nulls is null).
    """
    for _, _, agg in values:
        if agg not in _AGGS:
            raise ValueError(f"unsupported running aggregate {agg!r}")
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k) for k in keys] + [F.col(o) for o in order]
    staged = df
    for i, (value, _, _) in enumerate(values):
        staged = staged.withColumn(f"_v{i}", F.col(value) if isinstance(value, str) else value)
    shared_root(df.sparkSession)
    # The slice of a row must be the same for both uses below, so the ranged
    # rows are checkpointed once instead of being re-partitioned twice.
    ranged = (staged.repartitionByRange(n, *sort_cols)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    local_w = (Window.partitionBy("_slice", *keys).orderBy(*[F.col(o) for o in order])
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry_w = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged
    # One row per (slice, key): tiny next to the data, even for a hot key.
    totals = ranged.groupBy("_slice", *keys).agg(
        *[_AGGS[agg][0](f"_v{i}").alias(f"_t{i}") for i, (_, _, agg) in enumerate(values)])
    for i, (_, _, agg) in enumerate(values):
        local = local.withColumn(f"_l{i}", _AGGS[agg][0](f"_v{i}").over(local_w))
        totals = totals.withColumn(f"_c{i}", _AGGS[agg][0](f"_t{i}").over(carry_w))
    carries = totals.select(F.col("_slice").alias("_cs"), *[F.col(k).alias(f"_ck{j}") for j, k in enumerate(keys)],
                            *[f"_c{i}" for i in range(len(values))])
    # A null key is a key like any other: it carries its prefix too.
    cond = F.col("_slice") == F.col("_cs")
    for j, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_ck{j}"))
    joined = local.join(carries, cond, "left").drop("_cs", *[f"_ck{j}" for j in range(len(keys))])
    for i, (_, out, agg) in enumerate(values):
        carry, here = F.col(f"_c{i}"), F.col(f"_l{i}")
        joined = joined.withColumn(out, F.when(carry.isNull(), here).when(here.isNull(), carry)
                                   .otherwise(_AGGS[agg][1](carry, here)))
    helpers = [c for i in range(len(values)) for c in (f"_v{i}", f"_l{i}", f"_c{i}")]
    return joined.drop("_slice", *helpers)


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      value: str | Column, out: str, agg: str = "sum",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``agg`` of ``value`` over the key's rows up to and including each row."""
    return running_aggregates(df, keys, order, [(value, out, agg)], partitions)


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str,
                  partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its key, by ``order``."""
    return running_aggregate(df, keys, order, F.lit(1).cast("bigint"), out, "sum", partitions)
