"""Jobs over a folder of shop tables (``{folder}/{table}.parquet``).

Each job takes a session and the folder, reads the tables it needs and
returns the result as a lazy DataFrame.  Jobs that store tables create a
fresh database under the session's shared folder for their run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.sql import register_country_pick, register_email_url
from strata.operators import books, customers, orders
from strata.operators.conform import conform
from strata.operators.enrich import dedupe_columns
from strata.plans import reports, shop
from strata.sources.files import read_dataset
from strata.sources.rules import ColumnRule, JoinRule


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_dataset(spark, folder, name)


def latest_customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return customers.latest_profiles(_t(spark, folder, "customer_records"))


def dedupe_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders.current_orders(_t(spark, folder, "book_orders"))


def latest_book_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return reports.catalog_of(_t(spark, folder, "book_export_lines"))


def book_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.book_sales_by_category(_t(spark, folder, "book_orders"), _t(spark, folder, "book_export_lines"))


def top_books_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_books_by_units(_t(spark, folder, "book_orders"), _t(spark, folder, "book_export_lines"))


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_country(_t(spark, folder, "book_orders"), _t(spark, folder, "customer_records"))


def daily_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_order_stats(_t(spark, folder, "book_orders"))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_order_summary(_t(spark, folder, "book_orders"))


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.email_domain_counts(_t(spark, folder, "customer_records"))


def latest_currency_quote(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_currency_quote(_t(spark, folder, "currency_feed"))


def country_dimension_current(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_dimension_current(_t(spark, folder, "country_feed"))


def country_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_history(_t(spark, folder, "country_feed"))


def landing_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return orders.landing_file_report(_t(spark, folder, "book_orders"))


def book_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return books.price_changes(books.parse_export_lines(_t(spark, folder, "book_export_lines")))


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orphan_order_lines(_t(spark, folder, "book_orders"), _t(spark, folder, "book_export_lines"))


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_cohort_retention(_t(spark, folder, "book_orders"))


def book_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.book_pair_counts(_t(spark, folder, "book_orders"))


def revenue_rollup_country_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_rollup_country_category(
        _t(spark, folder, "book_orders"), _t(spark, folder, "customer_records"),
        _t(spark, folder, "book_export_lines"))


def customer_running_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_running_spend(_t(spark, folder, "book_orders"))


def approx_daily_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_daily_buyers(_t(spark, folder, "book_orders"))


def approx_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_total_quantiles(_t(spark, folder, "book_orders"))


def approx_heavy_books(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_heavy_books(_t(spark, folder, "book_orders"))


def sample_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sample_orders_by_month(_t(spark, folder, "book_orders"))


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customers_without_orders(_t(spark, folder, "customer_records"), _t(spark, folder, "book_orders"))


def orders_with_known_customer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_with_known_customer(_t(spark, folder, "book_orders"), _t(spark, folder, "customer_records"))


def orders_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_customer_as_of(_t(spark, folder, "book_orders"), _t(spark, folder, "customer_records"))


def orders_with_customer_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_with_customer_country(
        _t(spark, folder, "book_orders"), _t(spark, folder, "customer_records"), _t(spark, folder, "country_feed"))


def dedupe_join_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Orders joined to every customer record without renames, first column of each name kept."""
    o = _t(spark, folder, "book_orders")
    c = _t(spark, folder, "customer_records")
    joined = o.alias("o").join(c.alias("c"), F.col("o.customer_id") == F.col("c.customer_id"), "inner")
    return dedupe_columns(joined)


def customer_key_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_key_reconciliation(_t(spark, folder, "book_orders"), _t(spark, folder, "customer_records"))


def customer_profile_flat(spark: SparkSession, folder: str) -> DataFrame:
    return customers.profile_flat(customers.latest_profiles(_t(spark, folder, "customer_records")))


def order_lines_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_lines_enriched(_t(spark, folder, "book_orders"), _t(spark, folder, "book_export_lines"),
                                        _t(spark, folder, "customer_records"))


def customer_email_urls(spark: SparkSession, folder: str, env: str = "dev") -> DataFrame:
    """Every raw email with its web address, computed by the SQL function for ``env``."""
    name = register_email_url(spark, env)
    _t(spark, folder, "customer_records").createOrReplaceTempView("customer_records_raw")
    return spark.sql(f"SELECT email, {name}(email) AS domain FROM customer_records_raw")


def explode_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order line, typed by field name, by an explode rule on ``books``."""
    rule = ColumnRule(None, None, "book_orders", "books", None, None, None, "orders", "line", None,
                      "array_struct", "book_id:STRING,quantity:INT,subtotal:DOUBLE")
    return conform(_t(spark, folder, "book_orders"), [rule])


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_lifetime_value(_t(spark, folder, "book_orders"), _t(spark, folder, "customer_records"))


def category_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_monthly_trend(_t(spark, folder, "book_orders"), _t(spark, folder, "book_export_lines"))


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival monitoring of the country, currency and town feeds."""
    return reports.feed_freshness({"country": _t(spark, folder, "country_feed"),
                                   "currency": _t(spark, folder, "currency_feed"),
                                   "towns": _t(spark, folder, "town_feed")})


def customer_churn_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers inactive for more than 180 days before the latest order, with their country."""
    return reports.customer_churn_flags(_t(spark, folder, "book_orders"), _t(spark, folder, "customer_records"))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed order file and day, the orders and revenue reported before and after it."""
    return orders.revenue_restatements(_t(spark, folder, "book_orders"))


def link_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of customers who share an email address, directly or through others."""
    return customers.linked_accounts(_t(spark, folder, "customer_records"))


def reference_name_gaps(spark: SparkSession, folder: str, rules: Sequence[JoinRule] = tuple(shop.NAME_GAP_RULES)) -> DataFrame:
    """Country names of the three reference feeds with their rows in each."""
    counts = {"country": reports.name_counts(_t(spark, folder, "country_feed"), "Country", "country_rows"),
              "currency": reports.name_counts(_t(spark, folder, "currency_feed"), "country", "currency_rows"),
              "towns": reports.name_counts(_t(spark, folder, "town_feed"), "country", "town_rows")}
    return reports.reference_name_gaps(counts, rules)


def customer_country_codes(spark: SparkSession, folder: str, env: str = shop.DEFAULT_ENV) -> DataFrame:
    """Each customer's country code: from the profile, or drawn by the environment's SQL function."""
    draw = register_country_pick(spark, env, shop.DEFAULT_SEED)
    return spark.sql(
        f"""SELECT customer_id, coalesce(code, {draw}(CAST(customer_id AS STRING))) AS iso_code, code IS NULL AS drawn
        FROM {{coded}}""", coded=customers.profile_country_codes(_t(spark, folder, "customer_records")))
