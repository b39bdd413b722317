"""Jobs that store tables: conform, fill, enrich, quarantines, merges, save modes.

Each job reads the shop tables from a folder, stores its tables in fresh
databases for the run (named after the rule schemas, e.g. ``silver_dev``)
and returns the stored result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from strata.operators import books, customers, fill, orders
from strata.operators.conform import STAMP_COLUMN, conform_table
from strata.operators.dedupe import first_per_key_by_max
from strata.operators.enrich import broadcast_if_small, split_by_match
from strata.operators.tables import (
    add_changes,
    batch_winners,
    create_keyed_table,
    fill_table,
    read_keyed_table,
    replace_table,
    rewrite_in_place,
    save_table,
    settle_changes,
)
from strata.plans import layers, reports, shop
from strata.sources.files import read_dataset
from strata.sources.rules import JoinRule, bare_name, load_column_rules, load_join_rules, resolve_rule_environment
from strata.streaming.jobs import customer_order, customer_replaces

AS_OF = shop.DEFAULT_AS_OF
ENV = shop.DEFAULT_ENV
SEED = shop.DEFAULT_SEED


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_dataset(spark, folder, name)


def _column_rules(spark: SparkSession, folder: str):
    return load_column_rules(_t(spark, folder, "column_rules"), ENV)


def _target(spark: SparkSession, folder: str, name: str, rules=None) -> layers.Target:
    """The conform target ``name``; ``rules`` are the column rules if already loaded."""
    chosen = [r for r in (rules if rules is not None else _column_rules(spark, folder)) if r.target_table == name]
    [target] = layers.group_column_rules(chosen)
    return target


def resolve_rule_environment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both rule tables as (rule_kind, rule_no, field, value) with '{env}' resolved."""
    return resolve_rule_environment(_t(spark, folder, "column_rules"), _t(spark, folder, "join_rules"), ENV)


# ---------------------------------------------------------------- conform

def _conform_one(spark: SparkSession, folder: str, target: str, raw: DataFrame) -> DataFrame:
    ns = shop.run_namespace(spark)
    _, written = layers.conform_target(spark, _target(spark, folder, target), ns, AS_OF, source=raw)
    return written


def conform_country(spark: SparkSession, folder: str) -> DataFrame:
    """Country feed conformed by its rules (trimmed text), stamped, table replaced."""
    return _conform_one(spark, folder, "country", _t(spark, folder, "country_feed"))


def conform_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Currency feed conformed: text trimmed, value a lenient 32-bit integer; table replaced."""
    return _conform_one(spark, folder, "currency", _t(spark, folder, "currency_feed"))


def conform_towns(spark: SparkSession, folder: str) -> DataFrame:
    """Town feed conformed: all ruled columns trimmed text; table replaced."""
    return _conform_one(spark, folder, "towns", _t(spark, folder, "town_feed"))


def conform_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records with their country tag, conformed: id as text, profile parsed; table replaced."""
    raw = shop.raw_customers(_t(spark, folder, "customer_records"), SEED)
    return _conform_one(spark, folder, "customers", raw)


def conform_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows conformed: times typed, customer id as text, lines retyped by position; table replaced."""
    return _conform_one(spark, folder, "orders", _t(spark, folder, "book_orders"))


def _unstamped(spark: SparkSession, folder: str, target: str, feed: str, rules=None) -> DataFrame:
    return conform_table(_t(spark, folder, feed), _target(spark, folder, target, rules).rules, stamp_column=None)


# ---------------------------------------------------------------- fills

def _fill_in_place(spark: SparkSession, conformed: DataFrame, transform) -> DataFrame:
    ns = shop.run_namespace(spark)
    name = ns.table("silver_dev", "table_to_fill")
    replace_table(conformed, name)
    return rewrite_in_place(spark, name, transform)


def fill_country_code(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed countries with codes overwritten from the exact-name lookup, rewritten in place."""
    return _fill_in_place(spark, _unstamped(spark, folder, "country", "country_feed"), fill.fill_country_code)


def fill_ocean(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed countries with missing oceans filled from the case-blind lookup, rewritten in place."""
    return _fill_in_place(spark, _unstamped(spark, folder, "country", "country_feed"), fill.fill_ocean)


def fill_town_code(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed towns with missing codes filled from the town lookup, rewritten in place."""
    return _fill_in_place(spark, _unstamped(spark, folder, "towns", "town_feed"), fill.fill_town_code)


def fill_currency_value(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed currency rows with missing values drawn in [5, 100], rewritten in place."""
    return _fill_in_place(spark, _unstamped(spark, folder, "currency", "currency_feed"),
                          lambda df: shop.fill_currency(df, SEED))


def fill_code_if_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed countries with only missing codes filled, matching names case-blind."""
    df = _unstamped(spark, folder, "country", "country_feed")
    return fill.fill_code_if_missing(df, "Country", "country_code")


def fill_country_fields(spark: SparkSession, folder: str, save_as_table: bool = True) -> DataFrame:
    """Code and ocean filled together in named columns; stored in place or returned."""
    def transform(df: DataFrame) -> DataFrame:
        return fill.fill_country_fields(df, "Country", "country_code", "Oceans")

    df = _unstamped(spark, folder, "country", "country_feed")
    if not save_as_table:
        return transform(df)
    return _fill_in_place(spark, df, transform)


def fill_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Values present after each single fill, and values the fill supplied."""
    rules = _column_rules(spark, folder)
    country = _unstamped(spark, folder, "country", "country_feed", rules)
    towns = _unstamped(spark, folder, "towns", "town_feed", rules)
    currency = _unstamped(spark, folder, "currency", "currency_feed", rules)
    measured = [
        ("country", "Oceans", country, fill.fill_ocean),
        ("country", "country_code", country, fill.fill_country_code),
        ("towns", "cod_town", towns, fill.fill_town_code),
        ("currency", "value", currency, lambda df: shop.fill_currency(df, SEED)),
    ]
    parts = [fill.coverage_of(transform(df.withColumn("_before", F.col(column))), table, column, "_before")
             for table, column, df, transform in measured]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fill_reference_tables(spark: SparkSession, folder: str, namespace=None) -> DataFrame:
    """Conform country, towns and currency with their fills applied, each written once."""
    ns = namespace or shop.run_namespace(spark)
    fills = shop.standard_fills(SEED)
    feeds = {"country": "country_feed", "towns": "town_feed", "currency": "currency_feed"}
    rules = _column_rules(spark, folder)
    written = {}
    for target, feed in feeds.items():
        _, written[target] = layers.conform_target(
            spark, _target(spark, folder, target, rules), ns, AS_OF, source=_t(spark, folder, feed),
            fill=fills[target])
    return written["country"]


# ---------------------------------------------------------------- enrich

def _enrich_inputs(spark: SparkSession, folder: str, ns, want: set[str]) -> None:
    """Store the conformed tables the join rules read, under their rule names."""
    rules = _column_rules(spark, folder)
    if "customers" in want:
        layers.conform_target(spark, _target(spark, folder, "customers", rules), ns, AS_OF,
                              source=shop.raw_customers(_t(spark, folder, "customer_records"), SEED))
    if "orders" in want:
        layers.conform_target(spark, _target(spark, folder, "orders", rules), ns, AS_OF,
                              source=_t(spark, folder, "book_orders"))
    if "towns" in want:
        layers.conform_target(spark, _target(spark, folder, "towns", rules), ns, AS_OF,
                              source=_t(spark, folder, "town_feed"), fill=shop.fill_towns)
    if "country" in want:
        dim = reports.country_dimension_current(_t(spark, folder, "country_feed"))
        replace_table(dim.withColumn(STAMP_COLUMN, F.lit(AS_OF).cast("timestamp")),
                      ns.table("silver_dev", "country"))


def _enrich_one(spark: SparkSession, folder: str, left: str, want: set[str]) -> DataFrame:
    ns = shop.run_namespace(spark)
    _enrich_inputs(spark, folder, ns, want)
    rules = [r for r in load_join_rules(_t(spark, folder, "join_rules"), ENV) if r.target_table.endswith(f".{left}")]
    _, written = layers.enrich_target(spark, rules[0].target_table, rules, ns, AS_OF)
    return written


def enrich_customers_country(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed customers inner-joined to the current country per code (customers_silver)."""
    return _enrich_one(spark, folder, "customers", {"customers", "country"})


def enrich_orders_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed orders inner-joined to every conformed customer record (orders_cust_silver)."""
    return _enrich_one(spark, folder, "orders", {"customers", "orders"})


def enrich_towns_country(spark: SparkSession, folder: str) -> DataFrame:
    """Filled towns left-joined to the current country by name (towns_country_silver)."""
    return _enrich_one(spark, folder, "towns", {"towns", "country"})


def enrich_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every join rule applied per left table; one report row per enriched table."""
    ns = shop.run_namespace(spark)
    _enrich_inputs(spark, folder, ns, {"customers", "orders", "towns", "country"})
    rules = load_join_rules(_t(spark, folder, "join_rules"), ENV)
    return layers.enrich_all(spark, rules, ns, AS_OF)


# ---------------------------------------------------------------- checks and quarantines

def quarantine_book_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each data line's validity and reason; valid books and quarantined lines stored."""
    ns = shop.run_namespace(spark)
    lines = _t(spark, folder, "book_export_lines")
    parsed = books.parse_export_lines(lines).cache()
    replace_table(books.valid_books(parsed).select("export_file", "line_no", *books.BOOK_FIELDS),
                  ns.table("bronze_dev", "books"))
    replace_table(books.quarantined_lines(lines, parsed), ns.table("bronze_dev", "books_quarantine"))
    return books.line_validity(parsed)


def order_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order rows whose header quantity or total disagrees with their lines, stored."""
    ns = shop.run_namespace(spark)
    name = ns.table("bronze_dev", "orders_quarantine")
    replace_table(orders.totals_mismatches(_t(spark, folder, "book_orders")), name)
    return spark.table(name)


def customer_record_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Failing raw customer records per reason (plus the total); failures stored."""
    ns = shop.run_namespace(spark)
    checked = customers.record_failures(_t(spark, folder, "customer_records"))
    name = ns.table("bronze_dev", "customers_quarantine")
    replace_table(checked.filter(F.size("reasons") > 0), name)
    return customers.check_counts(checked)


def tag_customer_iso_code(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customers stored, then tagged in place with a reproducible country code."""
    ns = shop.run_namespace(spark)
    name = ns.table("bronze_dev", "customers")
    replace_table(_t(spark, folder, "customer_records"), name)
    return rewrite_in_place(spark, name, lambda df: customers.tag_iso_code(df, SEED))


# ---------------------------------------------------------------- save modes

def save_table_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Five saves of two halves of the town feed under each mode, with row counts after each."""
    towns = _t(spark, folder, "town_feed")
    cutoff = F.lit(shop.DEFAULT_AS_OF.replace(year=2025)).cast("timestamp")
    a = towns.filter(F.col("landed_at") < cutoff)
    b = towns.filter(~(F.col("landed_at") < cutoff) | F.col("landed_at").isNull())
    ns = shop.run_namespace(spark)
    name = ns.table("bronze_dev", "towns_modes")
    steps = [("overwrite", a), ("append", b), ("ignore", a), ("error", b), ("overwrite", b)]
    report = []
    for i, (mode, df) in enumerate(steps, start=1):
        failed = False
        try:
            save_table(df, name, mode)
        except AnalysisException:
            failed = True
        report.append((i, mode, failed, spark.table(name).count()))
    schema = T.StructType([T.StructField("step", T.IntegerType()), T.StructField("mode", T.StringType()),
                           T.StructField("failed", T.BooleanType()), T.StructField("rows_after", T.LongType())])
    return spark.createDataFrame(report, schema)


# ---------------------------------------------------------------- merges

def _merge_files(spark: SparkSession, rows: DataFrame, file_col: str, files: list[str], name: str,
                 keys: list[str], order, buckets: int | None) -> DataFrame:
    """Apply each file's rows to a keyed table, one file at a time, in the given order.

    Each file's competing row per key is chosen once for all files up front
    (one ranking over file and key), and the result is staged laid out by
    file, so each step reads one file's partition and adds it to the table.
    """
    staged = name.rstrip("`") + "__landed`"
    replace_table(batch_winners(rows, [file_col, *keys], order).hint("rebalance", file_col), staged, partition_by=file_col)
    create_keyed_table(spark, name, rows.schema, buckets=buckets)
    for number, f in enumerate(files):
        add_changes(spark, name, spark.table(staged).filter(F.col(file_col) == F.lit(f)), number, keys, order)
    settle_changes(spark, name, keys, order)
    spark.sql(f"DROP TABLE IF EXISTS {staged}")
    return read_keyed_table(spark, name)


def merge_customer_updates(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """Apply the customer export files one at a time, in file order, to a keyed table."""
    records = _t(spark, folder, "customer_records")
    files = sorted(r[0] for r in records.select("source_file").distinct().collect())
    ns = shop.run_namespace(spark)
    return _merge_files(spark, records, "source_file", files, ns.table("silver_dev", "customers_current"),
                        ["customer_id"], customer_order(), buckets)


def order_replaces(new, old):
    """A delivery replaces one that arrived before it, or in the same file; names order files that arrived together."""
    return F.struct(new("landed_at"), new("landing_file")) >= F.struct(old("landed_at"), old("landing_file"))


def order_order():
    return [F.col("landed_at").desc_nulls_last(), F.col("landing_file").desc_nulls_last()]


def merge_order_redeliveries(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """Apply landed order files in arrival order to a keyed orders table."""
    rows = _t(spark, folder, "book_orders")
    arrivals = rows.groupBy("landing_file").agg(F.max("landed_at").alias("t")).collect()
    files = [r["landing_file"] for r in sorted(arrivals, key=lambda r: (r["t"], r["landing_file"]))]
    ns = shop.run_namespace(spark)
    return _merge_files(spark, rows, "landing_file", files, ns.table("silver_dev", "orders_current"),
                        ["order_id"], order_order(), buckets)


# ---------------------------------------------------------------- bands, gates, registers, erasure

def order_value_bands(spark: SparkSession, folder: str, bands: DataFrame | None = None,
                      rule: JoinRule = shop.VALUE_BAND_RULE) -> DataFrame:
    """Current orders joined to the value bands their totals fall in; bands without orders stay."""
    ns = shop.run_namespace(spark)
    if bands is None:
        bands = spark.createDataFrame(shop.VALUE_BANDS, "band string, low bigint, high bigint")
    current = first_per_key_by_max(_t(spark, folder, "book_orders"), ["order_id"], ["landed_at", "landing_file", "total"], ["total"])
    tables = {bare_name(rule.target_table): current, bare_name(rule.join_table): broadcast_if_small(bands)}
    _, written = layers.enrich_target(spark, rule.target_table, [rule], ns, AS_OF, tables=tables)
    return written.select("order_id", "total", "band")


def order_reference_gate(spark: SparkSession, folder: str, rule: JoinRule = shop.KNOWN_BUYER_RULE) -> DataFrame:
    """Delivered orders with known buyer and books stored for enrichment, all others with a reason.

    ``rule`` is a semi or anti join to the customers; the orders it keeps pass.
    """
    ns = shop.run_namespace(spark)
    passed, stopped = split_by_match(_t(spark, folder, "book_orders"), rule.join_source_alias,
                                     (_t(spark, folder, "customer_records"), rule.join_alias, rule.join_type, rule.join_condition))
    checked = orders.with_known_books(passed, reports.catalog_of(_t(spark, folder, "book_export_lines")).select("book_id"))
    accepted, rejected = ns.resolve(rule.enriched_table_name), ns.table("silver_dev", "orders_rejected")
    replace_table(checked.where("books_known").drop("books_known"), accepted)
    replace_table(checked.where("NOT books_known").drop("books_known").withColumn("reason", F.lit("book"))
                  .union(stopped.withColumn("reason", F.lit("buyer"))), rejected)
    return (spark.table(accepted).select("order_id", "landing_file", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
            .union(spark.table(rejected).select("order_id", "landing_file", F.lit(False), "reason")))


def town_register(spark: SparkSession, folder: str, transform: layers.Transform = reports.town_register) -> DataFrame:
    """The conformed towns consolidated by ``transform`` into a second table."""
    ns = shop.run_namespace(spark)
    towns = ns.table("silver_dev", "towns")
    replace_table(fill.fill_town_code(_unstamped(spark, folder, "towns", "town_feed")), towns)
    return fill_table(spark, towns, transform, ns.table("silver_dev", "town_register"))


def erase_inactive_customers(spark: SparkSession, tables: Sequence[str], active: DataFrame) -> None:
    """Erase the personal data of customers not in ``active`` from stored tables that have a customer_id."""
    for name in tables:
        rewrite_in_place(spark, name, lambda held: customers.erase_inactive(held, active))


def purge_inactive_customers(spark: SparkSession, folder: str, cutoff: datetime | str = shop.INACTIVE_SINCE) -> DataFrame:
    """Raw customer records after erasing inactive customers from raw, conformed and enriched tables."""
    ns = shop.run_namespace(spark)
    records, delivered = _t(spark, folder, "customer_records"), _t(spark, folder, "book_orders")
    raw = ns.table("bronze_dev", "customers")
    replace_table(records, raw)
    _enrich_inputs(spark, folder, ns, {"customers", "orders", "country"})
    rules = layers.group_join_rules(load_join_rules(_t(spark, folder, "join_rules"), ENV))
    enriched = [layers.enrich_target(spark, left, members, ns, AS_OF)[0]
                for left, members in rules.items() if bare_name(left) in ("customers", "orders")]
    known = ns.table("silver_dev", "active_customers")
    replace_table(customers.active_customers(records, delivered, cutoff), known)
    active = spark.table(known)
    erase_inactive_customers(spark, [raw, ns.table("silver_dev", "customers"), *enriched], active)
    return customers.flag_inactive(spark.table(raw), active)
