"""The whole flow in one call: ingest, tag, conform with fills, enrich.

Stages run strictly one after another (streams are awaited before the next
stage starts), and each table is written once per run.  Stream checkpoints
are kept, so a second run with no new files leaves every table unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.operators.customers import tag_iso_code
from strata.plans import layers, loads, shop
from strata.sources.rules import ColumnRule, JoinRule, Namespace
from strata.streaming.ingest import FeedDefinition, ingest_all


@dataclass(frozen=True)
class Landings:
    """Where each batch-loaded source lands."""

    customers_json: str
    orders_parquet: str
    books_csv: str


def refresh_all(spark: SparkSession, feeds: Sequence[FeedDefinition], landings: Landings,
                column_rules: Sequence[ColumnRule], join_rules: Sequence[JoinRule], namespace: Namespace,
                raw_schema: str, seed: str = shop.DEFAULT_SEED, as_of=None,
                enrich_tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run every stage once; one row per table written: layer, table name, rows.

    ``enrich_tables`` may supply join inputs by bare table name in place of
    the conformed tables (for example a current-record view of a table).
    """
    written: list[tuple[str, str, int]] = []
    raw = ingest_all(spark, feeds, as_of)
    for feed in feeds:
        if feed.table_name in raw:
            written.append(("raw", feed.table_name, raw[feed.table_name].count()))
    customers = loads.load_customers_json(spark, landings.customers_json, namespace.table(raw_schema, "customers"))
    orders = loads.load_orders_parquet(spark, landings.orders_parquet, namespace.table(raw_schema, "orders"))
    books = loads.load_books_csv_typed(spark, landings.books_csv, namespace.table(raw_schema, "books"))
    tagged = tag_iso_code(customers, seed)
    written += [("raw", "customers", customers.count()), ("raw", "orders", orders.count()),
                ("raw", "books", books.count())]
    sources = {"customers": tagged}
    conformed = layers.conform_all(spark, column_rules, namespace, as_of, sources=sources,
                                   fills=shop.standard_fills(seed))
    written += [("conformed", r["target_table"], r["rows_written"]) for r in conformed.collect()]
    enriched = layers.enrich_all(spark, join_rules, namespace, as_of, tables=enrich_tables)
    written += [("enriched", r["enriched_table"], r["rows_written"]) for r in enriched.collect()]
    schema = T.StructType([T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
                           T.StructField("rows", T.LongType())])
    return spark.createDataFrame(written, schema)
