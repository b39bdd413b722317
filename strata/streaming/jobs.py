"""Streaming jobs over landed order, customer and currency files.

Every job reads a landing folder with the file stream source (one file per
micro-batch when ``max_files_per_trigger`` is 1, in arrival order), keeps its
progress and state in a checkpoint, and stops once all available files are
processed.  Rerunning with the same checkpoint processes only new files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import (
    epoch_seconds_to_timestamp,
    timestamp_literal,
    utc_date_from_epoch,
    utc_date_from_timestamp,
)
from strata.operators.conform import STAMP_COLUMN, conform
from strata.operators.enrich import spread_join
from strata.operators.tables import (
    PART_COLUMN,
    add_changes,
    batch_winners,
    create_keyed_table,
    read_keyed_table,
    replace_table,
    settle_changes,
    upsert,
)
from strata.sources.rules import ColumnRule
from strata.streaming.ingest import few_listing_tasks, landed_schema

WATERMARK_DELAY = "2 days"
# State that grows with every key ever seen (first-arrival de-duplication)
# belongs in RocksDB, which keeps it off the JVM heap and spills to disk.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A batch stores what it changed instead of a snapshot, and keys aren't looked up only to count them.
ROCKSDB_SETTINGS = {"spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
                    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}


def _start_with(spark: SparkSession, settings: dict[str, str], start):
    """Start a query with session settings that apply to it alone.

    A streaming query copies the session's settings when it starts, so they
    are restored right after the start.
    """
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _state_settings(spark: SparkSession, state_store: str | None, state_partitions: int | None) -> dict[str, str]:
    """Settings a stateful query fixes in its checkpoint when it first starts.

    The number of state partitions cannot change afterwards; it defaults to
    the cluster's core count rather than the session's shuffle setting.
    """
    settings = {"spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism)}
    if state_store:
        settings |= {"spark.sql.streaming.stateStore.providerClass": state_store, **ROCKSDB_SETTINGS}
    return settings


def _stream(spark: SparkSession, landing: str, schema: T.StructType, fmt: str = "parquet",
            max_files_per_trigger: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _append_to_table(stream: DataFrame, table: str, checkpoint: str, partition_column: str | None = None) -> None:
    """Append a stream to a Parquet table until all available files are processed."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_column:
        writer = writer.partitionBy(partition_column)
    with few_listing_tasks(stream.sparkSession):
        writer.toTable(table).awaitTermination()
    stream.sparkSession.catalog.refreshTable(table.replace("`", ""))


def _refreshed(spark: SparkSession, table: str) -> DataFrame:
    """The keyed table as this session sees it after a stream's own session rewrote it."""
    spark.catalog.refreshTable(table.replace("`", ""))
    return read_keyed_table(spark, table)


def _ensure_keyed_table(spark: SparkSession, table: str, schema: T.StructType,
                        part_type: T.DataType = T.IntegerType(), buckets: int | None = None) -> None:
    if not spark.catalog.tableExists(table.replace("`", "")):
        create_keyed_table(spark, table, schema, part_type, buckets)


def merge_each_batch(table: str, keys: Sequence[str],
                     replaces: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
                     order: Callable[[], Sequence[Column]], partition: Callable[[], Column]):
    """A foreachBatch function that upserts each micro-batch into a keyed table.

    The upsert is deterministic, so a batch replayed after a failure leaves
    the table as it was.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, table, batch, keys, replaces, order(), partition())
    return merge


def _unique_rows() -> None:
    """Aggregated micro-batches hold one row per key already."""
    return None


def _window_month() -> Column:
    return F.trunc(utc_date_from_timestamp("window_start"), "month")


def _always(new, old) -> Column:
    """Streaming aggregates emit the full current value of a group: it always wins."""
    return F.lit(True)


def stream_orders_first_arrival(spark: SparkSession, landing: str, table: str, checkpoint: str,
                                max_files_per_trigger: int | None = 1,
                                state_store: str | None = ROCKSDB_PROVIDER,
                                state_partitions: int | None = None) -> DataFrame:
    """Append each order_id once, from the first file that delivers it.

    The set of seen order ids is streaming state kept in the checkpoint, so
    it survives restarts.
    """
    schema = landed_schema(spark, landing, f"{checkpoint.rstrip('/')}.landed")
    firsts = _stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger) \
        .dropDuplicates(["order_id"])
    settings = _state_settings(spark, state_store, state_partitions)
    _start_with(spark, settings, lambda: _append_to_table(firsts, table, checkpoint))
    return spark.table(table)


ORDER_DDL = ("order_id bigint, order_timestamp bigint, customer_id bigint, quantity bigint, total bigint, "
             "books array<struct<book_id:string,quantity:bigint,subtotal:bigint>>")


def stream_orders_await_customer(spark: SparkSession, orders_landing: str, customers_landing: str, table: str, checkpoint: str,
                                 max_files_per_trigger: int | None = 1, parts: int = 8,
                                 state_store: str | None = ROCKSDB_PROVIDER,
                                 state_partitions: int | None = None) -> DataFrame:
    """Append each different order row once a record of its buyer has arrived, before or after it.

    Both streams are freed of copies and joined; the join's state keeps orders
    that wait and customers already seen, so neither the order in which files
    arrive nor a restart changes the table.  A buyer's orders are dealt over
    ``parts`` groups, so that a large buyer's don't wait in one task.  Every
    order may still be delivered again, so the state grows with all orders.
    """
    orders = (_stream(spark, orders_landing, T.StructType.fromDDL(ORDER_DDL), max_files_per_trigger=max_files_per_trigger)
              .where("customer_id IS NOT NULL"))
    # Equal rows have the same SHA-256 digest, so the state keeps 32 bytes of an order in place of all its lines.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*orders.columns)), 256))
    orders = orders.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")
    known = (_stream(spark, customers_landing, T.StructType.fromDDL("customer_id bigint"), "json", max_files_per_trigger)
             .where("customer_id IS NOT NULL").dropDuplicates())
    released = spread_join(orders, known, "customer_id", "order_id", parts=parts).select(*orders.columns)
    settings = _state_settings(spark, state_store, state_partitions)
    _start_with(spark, settings, lambda: _append_to_table(released, table, checkpoint))
    return spark.table(table)


def stream_hourly_revenue(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = 1,
                          state_store: str | None = ROCKSDB_PROVIDER,
                          state_partitions: int | None = None,
                          finished_table: str | None = None) -> DataFrame:
    """Hourly order counts and revenue, dropping orders that arrive too late.

    The watermark trails the latest order time seen by two days; an order is
    dropped when its hour closed at or before the watermark in force when its
    batch started.  Updated hours are merged into ``table`` after every
    batch, so hours still open when a run stops are reported too.  With
    ``finished_table``, hours that can no longer change are also appended
    there, each exactly once.
    """
    schema = landed_schema(spark, landing, f"{checkpoint.rstrip('/')}.landed")
    orders = (_stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
              .filter(F.col("order_timestamp").isNotNull())
              .withColumn("event_time", epoch_seconds_to_timestamp("order_timestamp"))
              .withWatermark("event_time", WATERMARK_DELAY))
    hourly = orders.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"))
    out = hourly.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                        "orders", F.col("revenue").cast("bigint").alias("revenue"))
    out_schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                               T.StructField("window_end", T.TimestampType()),
                               T.StructField("orders", T.LongType()), T.StructField("revenue", T.LongType())])
    # Partitioned by month, a batch rewrites only the months its orders fall in.
    _ensure_keyed_table(spark, table, out_schema, T.DateType())
    merge = merge_each_batch(table, ["window_start"], _always, _unique_rows, _window_month)
    if finished_table:
        merge = _append_finished_hours(spark, merge, table, finished_table, out_schema)
    # With a single stateful operator, late rows are tested against the
    # watermark of the batch they arrive in rather than the one before it.
    settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false",
                **_state_settings(spark, state_store, state_partitions)}
    query = _start_with(spark, settings, lambda: (
        out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(merge).trigger(availableNow=True).start()))
    query.awaitTermination()
    if finished_table:
        spark.catalog.refreshTable(finished_table.replace("`", ""))
    return _refreshed(spark, table)


WATERMARK_DELAY_MICROS = 2 * 86_400 * 1_000_000


def _append_finished_hours(spark: SparkSession, merge, table: str, finished: str, schema: T.StructType):
    """Wrap a merge so that hours closed for good are appended to ``finished``.

    An hour is closed once its end is at or before the latest hour start
    seen minus the watermark delay: a bound that never passes Spark's own
    watermark, so a closed hour cannot receive more orders.  Each batch
    appends the hours that closed since the previous boundary (reading only
    the months from that boundary on), and the boundary is recovered from
    ``finished`` after a restart, so no hour is appended twice.
    """
    if not spark.catalog.tableExists(finished.replace("`", "")):
        replace_table(spark.createDataFrame([], schema), finished)
    state: dict[str, int | None] = {}

    def merge_and_append(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        merge(batch, batch_id)
        if "boundary" not in state:
            state["boundary"] = session.table(finished).agg(F.max(F.unix_micros("window_end"))).first()[0]
            state["latest"] = session.table(table).agg(F.max(F.unix_micros("window_start"))).first()[0]
        latest = batch.agg(F.max(F.unix_micros("window_start"))).first()[0]
        if latest is not None and (state["latest"] is None or latest > state["latest"]):
            state["latest"] = latest
        if state["latest"] is None:
            return
        bound = state["latest"] - WATERMARK_DELAY_MICROS
        if state["boundary"] is not None and bound <= state["boundary"]:
            return
        closed = session.table(table)
        if state["boundary"] is not None:
            since = F.trunc(utc_date_from_timestamp(F.timestamp_micros(F.lit(state["boundary"]))), "month")
            closed = closed.filter((F.col(PART_COLUMN) >= since)
                                   & (F.unix_micros("window_end") > F.lit(state["boundary"])))
        closed = closed.filter(F.unix_micros("window_end") <= F.lit(bound))
        closed.select(*schema.fieldNames()).write.mode("append").saveAsTable(finished)
        state["boundary"] = bound

    return merge_and_append


def stream_daily_book_units(spark: SparkSession, landing: str, table: str, checkpoint: str,
                            max_files_per_trigger: int | None = 1,
                            state_store: str | None = ROCKSDB_PROVIDER,
                            state_partitions: int | None = None) -> DataFrame:
    """Running units and lines per (order day, book) over first deliveries of orders."""
    schema = landed_schema(spark, landing, f"{checkpoint.rstrip('/')}.landed")
    firsts = _stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger) \
        .dropDuplicates(["order_id"])
    lines = (firsts.filter(F.col("order_timestamp").isNotNull())
             .select(utc_date_from_epoch("order_timestamp").alias("order_date"), F.explode("books").alias("l")))
    totals = lines.groupBy("order_date", F.col("l.book_id").alias("book_id")).agg(
        F.sum("l.quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines"))
    out_schema = T.StructType([T.StructField("order_date", T.DateType()), T.StructField("book_id", T.StringType()),
                               T.StructField("units", T.LongType()), T.StructField("lines", T.LongType())])
    _ensure_keyed_table(spark, table, out_schema, T.DateType())
    merge = merge_each_batch(table, ["order_date", "book_id"], _always, _unique_rows,
                             lambda: F.trunc(F.col("order_date"), "month"))
    _start_with(spark, _state_settings(spark, state_store, state_partitions), lambda: _run(
        totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)))
    return _refreshed(spark, table)


def customer_replaces(new, old) -> Column:
    """A dated record replaces an older or undated one; so applying a file again changes nothing."""
    return new("updated").isNotNull() & (old("updated").isNull() | (new("updated") > old("updated")))


def customer_order() -> list[Column]:
    return [F.col("updated").desc_nulls_last()]


CUSTOMER_RECORD_DDL = "customer_id bigint, email string, profile string, updated timestamp, source_file string"


def stream_customer_upsert(spark: SparkSession, landing: str, table: str, checkpoint: str,
                           buckets: int | None = None, max_files_per_trigger: int | None = 1,
                           schema: str = CUSTOMER_RECORD_DDL) -> DataFrame:
    """Merge customer export files into the current-customer table, batch by batch.

    The files are read with the declared record layout: a file in which a
    field happens to be null everywhere still yields that column.
    ``buckets`` counts only when the table is first created.
    """
    declared = T.StructType.fromDDL(schema)
    records = _stream(spark, landing, declared, fmt="json", max_files_per_trigger=max_files_per_trigger)
    _ensure_keyed_table(spark, table, records.schema, buckets=buckets)
    # A run that broke off may have left batches, whose numbers another checkpoint would use again.
    settle_changes(spark, table, ["customer_id"], customer_order())

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_changes(batch.sparkSession, table, batch_winners(batch, ["customer_id"], customer_order()), batch_id, ["customer_id"], customer_order())

    _run(records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge))
    spark.catalog.refreshTable(table.replace("`", ""))
    settle_changes(spark, table, ["customer_id"], customer_order())
    return _refreshed(spark, table)


def stream_conform(spark: SparkSession, landing: str, rules: Sequence[ColumnRule], table: str,
                   checkpoint: str, as_of=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Conform rows by column rules as their files land, appending to a table."""
    schema = landed_schema(spark, landing, f"{checkpoint.rstrip('/')}.landed")
    stream = _stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
    stamp = F.current_timestamp() if as_of is None else timestamp_literal(as_of)
    conformed = conform(stream, rules).withColumn(STAMP_COLUMN, stamp)
    _append_to_table(conformed, table, checkpoint, STAMP_COLUMN)
    return spark.table(table)
