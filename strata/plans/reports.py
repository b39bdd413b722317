"""Reports over the shop's current data.

Each function takes raw DataFrames and returns a lazy report DataFrame.
Aggregations pre-aggregate before they join (per book, per buyer), so
joins on hot keys such as the wholesale customer or the bestsellers move
one partial row per task rather than every order line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import (
    blank_to_null,
    epoch_seconds_to_timestamp,
    key_text,
    keyed_uniform,
    lenient_int,
    normalized_key,
    utc_date_from_epoch,
    utc_month_from_epoch,
)
from strata.operators.books import latest_catalog, parse_export_lines
from strata.operators.customers import country_key, email_domains, latest_profiles, tag_iso_code
from strata.operators.dedupe import first_per_key_by_max, latest_per_key, prevailing_values
from strata.operators.enrich import BROADCAST_KEYS, enrich, is_small, join_chain, spread_join
from strata.operators.orders import current_orders, order_lines
from strata.operators.running import running_aggregate, running_aggregates
from strata.sources.rules import JoinRule, bare_name


def catalog_of(lines: DataFrame) -> DataFrame:
    """The current catalog (one row per book) from raw export lines."""
    return latest_catalog(parse_export_lines(lines))


def buyer_countries(records: DataFrame) -> DataFrame:
    """customer_id -> country_key from the latest profile."""
    return latest_profiles(records).select("customer_id", country_key(F.col("profile")).alias("country_key"))


def book_sales_by_category(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units, revenue (refunds negative) and distinct orders per catalog category over
    current orders' lines; unknown books and null categories form the null category."""
    current = current_orders(orders)
    per_order_book = (order_lines(current, "order_id")
                      .groupBy("order_id", "book_id")
                      .agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue")))
    categories = catalog_of(lines).select("book_id", "category")
    joined = per_order_book.join(categories, "book_id", "left")
    return joined.groupBy("category").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.countDistinct("order_id").alias("orders"))


def top_books_by_units(orders: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The k books with most units over current orders' lines (ties by book id),
    ranked from 1, with catalog titles (null for unknown books)."""
    units = (order_lines(current_orders(orders), "order_id")
             .groupBy("book_id").agg(F.sum("quantity").cast("bigint").alias("units")))
    top = units.orderBy(F.col("units").desc(), F.col("book_id").asc_nulls_first()).limit(k)
    titles = catalog_of(lines).select("book_id", "title")
    ranked = top.join(titles, "book_id", "left")
    w = Window.orderBy(F.col("units").desc(), F.col("book_id").asc_nulls_first())
    # The window sees at most k rows.
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "book_id", "title", "units")


def revenue_by_country(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Current orders and their revenue per buyer country (latest profile address,
    lower-cased and trimmed); guests and buyers without a country form the null key."""
    per_buyer = (current_orders(orders).groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")))
    joined = per_buyer.join(buyer_countries(records), "customer_id", "left")
    return joined.groupBy("country_key").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").cast("bigint").alias("revenue"))


def daily_order_stats(orders: DataFrame) -> DataFrame:
    """Per UTC day of order time: current orders, revenue, units and distinct buyers."""
    current = current_orders(orders).filter(F.col("order_timestamp").isNotNull())
    return current.groupBy(utc_date_from_epoch("order_timestamp").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"),
        F.sum("quantity").alias("units"), F.countDistinct("customer_id").alias("buyers"))


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per buyer of a current order: order count, spend (0 if no totals), first and last order time."""
    current = current_orders(orders).filter(F.col("customer_id").isNotNull())
    return current.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("spend"),
        epoch_seconds_to_timestamp(F.min("order_timestamp")).alias("first_order"),
        epoch_seconds_to_timestamp(F.max("order_timestamp")).alias("last_order"))


def email_domain_counts(records: DataFrame) -> DataFrame:
    """Current customers per email domain (trimmed, lower-cased; null without an '@')."""
    return email_domains(latest_profiles(records))


def latest_currency_quote(currency_feed: DataFrame) -> DataFrame:
    """Per country key, the latest readable quote from the currency feed (value as a
    32-bit integer, currency upper-cased)."""
    keyed = (currency_feed
             .select(F.lower(F.trim("country")).alias("country_key"), "landed_at", "landing_file",
                     lenient_int("value").alias("value"),
                     F.upper(F.trim("currency")).alias("currency"))
             .filter((F.col("country_key") != F.lit("")) & F.col("value").isNotNull()))
    best = latest_per_key(keyed, ["country_key"], [
        F.col("landed_at").desc_nulls_last(), F.col("landing_file").desc_nulls_last(), F.col("value").desc()])
    return best.select("country_key", "landed_at", "value", "currency")


def country_records(country_feed: DataFrame) -> DataFrame:
    """Feed rows with a valid two-letter code and their trimmed attributes."""
    def attr(c: str):
        t = F.trim(F.col(c))
        return F.when(t != F.lit(""), t)
    code = F.upper(F.trim("country_code"))
    return (country_feed.select(
        code.alias("country_code"), attr("Country").alias("Country"), attr("Continent").alias("Continent"),
        attr("Oceans").alias("Oceans"), "landed_at", "landing_file",
        F.trim("Country").alias("_country_order"))
        .filter(F.col("country_code").rlike("^[A-Z]{2}$")))


def country_dimension_current(country_feed: DataFrame) -> DataFrame:
    """The current record per two-letter country code from the country feed."""
    best = latest_per_key(country_records(country_feed), ["country_code"], [
        F.col("landed_at").desc_nulls_last(), F.col("landing_file").desc_nulls_last(),
        F.col("_country_order").desc_nulls_last()])
    return best.select("country_code", "Country", "Continent", "Oceans", "landed_at")


def country_history(country_feed: DataFrame) -> DataFrame:
    """Versions of each code's attributes with validity periods.

    Rows collapse to one per (code, landed_at) in a map-side-combined
    aggregate before the ordered window, so the window sees one row per
    extract, not one per feed row.
    """
    per_extract = first_per_key_by_max(
        country_records(country_feed), ["country_code", "landed_at"],
        [F.col("landing_file"), F.col("_country_order")], ["Country", "Continent", "Oceans"])
    w = Window.partitionBy("country_code").orderBy("landed_at")
    attrs = F.struct("Country", "Continent", "Oceans")
    prev = F.lag(attrs).over(w)
    starts = (per_extract.withColumn("_changed", prev.isNull() | ~prev.eqNullSafe(attrs))
              .filter("_changed"))
    versions = starts.withColumn("valid_to", F.lead("landed_at").over(w))
    return versions.select(
        "country_code", F.col("landed_at").alias("valid_from"), "valid_to",
        "Country", "Continent", "Oceans", F.col("valid_to").isNull().alias("is_current"))


def orphan_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Books on current order lines that the catalog lacks: lines, units and orders per book id."""
    per_order_book = (order_lines(current_orders(orders), "order_id")
                      .groupBy("order_id", "book_id")
                      .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")))
    known = catalog_of(lines).select("book_id")
    missing = per_order_book.join(known, "book_id", "left_anti")
    return missing.groupBy("book_id").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("units").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("orders"))


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per first-order month of buyers and months since: buyers active then, and cohort size."""
    current = current_orders(orders).filter(
        F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
    active = current.select("customer_id", utc_month_from_epoch("order_timestamp").alias("month")).distinct()
    # A buyer has one row per month here, and a cohort one per later month, so both windows stay small.
    cohort = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    months_since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    activity = (active.select("month", cohort).groupBy("cohort_month", months_since)
                .agg(F.count(F.lit(1)).alias("active")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return activity.select("cohort_month", "months_since", "active", size.alias("cohort_size"))


def _pairs(ids: Column) -> Column:
    """All (a, b) with a before b in a sorted array, as an array of structs."""
    n = F.size(ids)
    return F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(F.sequence(i + 1, F.greatest(n, i + 1)),
                              lambda j: F.struct(F.element_at(ids, i).alias("book_a"),
                                                 F.element_at(ids, j).alias("book_b")))))


def _pair_counts(sets: DataFrame) -> DataFrame:
    return (sets.filter(F.size("_ids") >= 2).select(F.explode(_pairs(F.col("_ids"))).alias("p"))
            .select("p.book_a", "p.book_b").groupBy("book_a", "book_b").agg(F.count(F.lit(1)).alias("orders")))


def book_pair_counts(orders: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent pairs of different books bought in one current order.

    Pairs are formed inside each order's row with array functions (no
    self-join) and counted with a partially combined aggregate; the top-k
    keeps k rows per task.
    """
    ids = F.array_sort(F.array_distinct(F.filter(F.transform("books", lambda b: b["book_id"]),
                                                 lambda x: x.isNotNull())))
    sets = current_orders(orders).select("order_id", ids.alias("_ids")).filter(F.size("_ids") >= 2)
    counts = _pair_counts(sets)
    order = [F.col("orders").desc(), F.col("book_a").asc(), F.col("book_b").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "book_a", "book_b", "orders")


def revenue_rollup_country_category(orders: DataFrame, records: DataFrame, lines: DataFrame) -> DataFrame:
    """Line revenue and units by buyer country and category, with per-country
    subtotals (category_total) and a grand total (both flags)."""
    per_buyer_book = (order_lines(current_orders(orders), "customer_id")
                      .groupBy("customer_id", "book_id")
                      .agg(F.sum("subtotal").alias("revenue"), F.sum("quantity").alias("units")))
    with_country = per_buyer_book.join(buyer_countries(records), "customer_id", "left")
    with_category = with_country.join(catalog_of(lines).select("book_id", "category"), "book_id", "left")
    rolled = with_category.rollup("country_key", "category").agg(
        F.grouping("country_key").alias("_gc"), F.grouping("category").alias("_gk"),
        F.sum("revenue").cast("bigint").alias("revenue"), F.sum("units").cast("bigint").alias("units"))
    return rolled.select("country_key", "category",
                         (F.col("_gk") == 1).alias("category_total"),
                         (F.col("_gc") == 1).alias("country_total"), "revenue", "units")


def customer_running_spend(orders: DataFrame) -> DataFrame:
    """Each current order of each buyer with its 1-based position and running spend
    (null totals count as 0), ordered by order time then order id."""
    current = (current_orders(orders)
               .filter(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
               .select("order_id", "customer_id", "order_timestamp",
                       F.coalesce(F.col("total"), F.lit(0)).alias("_spend"), F.lit(1).alias("_one")))
    seq = running_aggregates(current, ["customer_id"], ["order_timestamp", "order_id"],
                             [("_spend", "running_spend", "sum"), ("_one", "order_seq", "sum")])
    return seq.select("order_id", "customer_id",
                      epoch_seconds_to_timestamp("order_timestamp").alias("order_time"),
                      F.col("order_seq").cast("int").alias("order_seq"),
                      F.col("running_spend").cast("bigint").alias("running_spend"))


def approx_daily_buyers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per UTC day over all delivered rows (HyperLogLog)."""
    dated = orders.filter(F.col("order_timestamp").isNotNull())
    return dated.groupBy(utc_date_from_epoch("order_timestamp").alias("order_date")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("buyers_est"))


def approx_total_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current order totals, with n."""
    qs = [0.5, 0.9, 0.99]
    totals = current_orders(orders).filter(F.col("total").isNotNull())
    agg = totals.agg(F.percentile_approx("total", qs, accuracy).alias("_v"), F.count(F.lit(1)).alias("n"))
    return agg.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                            F.col("_v").alias("value"))), "n") \
        .select(F.col("q").cast("double"), F.col("value").cast("bigint"), "n")


def approx_heavy_books(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Books holding at least ``share`` of all line units.

    Units per book come from a partially combined aggregate (exact, and no
    larger than the number of books), then are compared with the total.
    """
    units = order_lines(orders, "order_id").groupBy("book_id").agg(F.sum("quantity").alias("units"))
    total = units.agg(F.sum("units")).scalar()
    return (units.filter(F.col("units") >= F.lit(share) * total)
            .select("book_id", F.col("units").cast("bigint").alias("units_est")))


def sample_orders_by_month(orders: DataFrame, seed: str = "42", fraction: float = 0.01) -> DataFrame:
    """A reproducible sample: each current order kept by a draw keyed on seed and order_id."""
    current = current_orders(orders).filter(F.col("order_timestamp").isNotNull())
    u = keyed_uniform(seed, key_text([F.col("order_id")]))
    return current.filter(u < F.lit(fraction))


def order_lines_enriched(orders: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """One row per line of every current order with catalog attributes and the buyer's country.

    A large buyer's orders, and those without a buyer, are dealt over several tasks.
    """
    current = spread_join(current_orders(orders), buyer_countries(records), "customer_id", "order_id", "left")
    exploded = order_lines(current, "order_id", "customer_id", "order_timestamp", "country_key")
    catalog = catalog_of(lines).select("book_id", "title", "category", F.col("price").alias("list_price"))
    return (exploded.join(catalog, "book_id", "left")
            .select("order_id", "line_no", "customer_id",
                    epoch_seconds_to_timestamp("order_timestamp").alias("order_time"),
                    "book_id", "quantity", "subtotal", "title", "category", "list_price", "country_key"))


def customer_key_reconciliation(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Every customer id on either side with presence flags and row counts per side."""
    left = (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_rows")))
    right = records.groupBy("customer_id").agg(F.count(F.lit(1)).alias("record_rows"))
    joined = left.join(right, "customer_id", "full_outer")
    return joined.select(
        "customer_id", F.col("order_rows").isNotNull().alias("in_orders"),
        F.col("record_rows").isNotNull().alias("in_customers"),
        F.coalesce("order_rows", F.lit(0)).cast("bigint").alias("order_rows"),
        F.coalesce("record_rows", F.lit(0)).cast("bigint").alias("record_rows"))


def customers_without_orders(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer records (all versions and copies) of customers with no order row."""
    buyers = orders.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return records.join(buyers, "customer_id", "left_anti")


def orders_with_known_customer(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Order rows (copies kept) whose buyer has at least one customer record.

    Orders stay where they are unless very many buyers have no record; then a
    large buyer's orders are dealt over several tasks.
    """
    named = orders.where("customer_id IS NOT NULL")
    unknown = named.select("customer_id").distinct().join(records.select("customer_id"), "customer_id", "left_anti")
    if is_small(unknown, BROADCAST_KEYS):
        return named.join(F.broadcast(unknown), "customer_id", "left_anti").select(*orders.columns)
    known = records.select("customer_id").distinct()
    return spread_join(orders, known, "customer_id", "order_id", "left_semi").select(*orders.columns)


def orders_customer_as_of(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Per order the latest customer ``updated`` at or before the order time.

    An as-of lookup without pairing every order with every version: orders
    and customer versions are merged into one time line per customer, and a
    distributed running maximum carries the last version time forward.
    """
    current = current_orders(orders).select(
        "order_id", "customer_id", epoch_seconds_to_timestamp("order_timestamp").alias("order_time"))
    events = current.filter(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull()).select(
        "customer_id", F.col("order_time").alias("_t"), F.lit(1).alias("_kind"),
        "order_id", F.lit(None).cast("timestamp").alias("_updated"))
    versions = records.filter(F.col("updated").isNotNull()).select(
        "customer_id", F.col("updated").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("bigint").alias("order_id"), F.col("updated").alias("_updated"))
    # Versions sort before orders at the same instant: "at or before" the order.
    line = events.unionByName(versions)
    carried = running_aggregate(line, ["customer_id"], ["_t", "_kind", "order_id"],
                                F.unix_micros("_updated"), "_last", "max")
    found = carried.filter(F.col("_kind") == 1).select(
        "order_id", F.timestamp_micros("_last").alias("customer_updated"))
    return (current.join(found, "order_id", "left")
            .select("order_id", "customer_id", "order_time", "customer_updated"))


def orders_with_customer_country(orders: DataFrame, records: DataFrame, country_feed: DataFrame,
                                 seed: str = "42") -> DataFrame:
    """Current orders joined to the latest profile's country tag, then to the current
    country record for that code."""
    current = current_orders(orders).select("order_id", "customer_id")
    customers = tag_iso_code(latest_profiles(records), seed).select("customer_id", "iso_code")
    countries = country_dimension_current(country_feed).select(
        "country_code", F.col("Country").alias("country_name"), F.col("Continent").alias("continent"))
    joined = join_chain(current, "orders", [
        (customers, "customers", "inner", "orders.customer_id = customers.customer_id"),
        (countries, "country", "inner", "customers.iso_code = country.country_code"),
    ])
    return joined.select(F.col("orders.order_id").alias("order_id"),
                         F.col("orders.customer_id").alias("customer_id"),
                         F.col("customers.iso_code").alias("iso_code"),
                         F.col("country.country_name").alias("country_name"),
                         F.col("country.continent").alias("continent"))


def customer_lifetime_value(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Per buyer over current orders: orders, spend, first and last order, tenure,
    and the buyer's position by spend within their country (1 = top spender).

    The position is a running count over buyers range-partitioned by
    (country, spend), so a country holding most buyers still spreads over
    many tasks.
    """
    current = current_orders(orders).filter(F.col("customer_id").isNotNull())
    per_buyer = current.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("spend"),
        F.min("order_timestamp").alias("_first"), F.max("order_timestamp").alias("_last"))
    with_country = per_buyer.join(buyer_countries(records), "customer_id", "left") \
        .withColumn("_neg_spend", -F.col("spend"))
    ranked = running_aggregates(with_country, ["country_key"], ["_neg_spend", "customer_id"],
                                [(F.lit(1).cast("bigint"), "_pos", "sum")])
    return ranked.select(
        "customer_id", "country_key", "orders", "spend",
        epoch_seconds_to_timestamp("_first").alias("first_order"),
        epoch_seconds_to_timestamp("_last").alias("last_order"),
        F.floor((F.col("_last") - F.col("_first")) / 86400).cast("int").alias("tenure_days"),
        F.col("_pos").cast("int").alias("country_rank"))


def category_monthly_trend(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units and revenue of order lines per catalog category and UTC month of order
    time over current orders, with the previous month's units of the same category
    and the change.  Unknown books fall in the null category."""
    current = current_orders(orders).filter(F.col("order_timestamp").isNotNull())
    per_month_book = (order_lines(current, "order_timestamp")
                      .groupBy(utc_month_from_epoch("order_timestamp").alias("month"), "book_id")
                      .agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue")))
    categories = catalog_of(lines).select("book_id", "category")
    monthly = (per_month_book.join(categories, "book_id", "left")
               .groupBy("category", "month")
               .agg(F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast("bigint").alias("revenue")))
    # One row per (category, month): the window holds a category's months only.
    w = Window.partitionBy("category").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_units = F.lag("units").over(w)
    is_previous = prev_month == F.add_months(F.col("month"), -1)
    return monthly.select(
        "category", "month", "units", "revenue",
        F.when(is_previous, prev_units).alias("prev_units"),
        F.when(is_previous, F.col("units") - prev_units).alias("units_change"))


def feed_freshness(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per landed feed: its latest file (by arrival, then name), that file's arrival
    time and row count, the number of files, and days since the file before it.

    Rows collapse to one per (feed, file) in a partially combined aggregate
    before the ordered window, which then holds one row per file.
    """
    files = None
    for name, df in feeds.items():
        part = df.select(F.lit(name).alias("feed"), "landing_file", "landed_at")
        files = part if files is None else files.unionByName(part)
    per_file = files.groupBy("feed", "landing_file").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"))
    ordered = Window.partitionBy("feed").orderBy("landed_at", "landing_file")
    latest_first = Window.partitionBy("feed").orderBy(F.col("landed_at").desc(), F.col("landing_file").desc())
    marked = (per_file
              .withColumn("_prev", F.lag("landed_at").over(ordered))
              .withColumn("files", F.count(F.lit(1)).over(Window.partitionBy("feed")))
              .withColumn("_rank", F.row_number().over(latest_first)))
    gap = (F.unix_micros("landed_at") - F.unix_micros("_prev")) / F.lit(86_400_000_000.0)
    return marked.filter(F.col("_rank") == 1).select(
        "feed", F.col("landing_file").alias("latest_file"), "landed_at", "rows", "files",
        gap.alias("days_since_previous"))


CHURN_AFTER_DAYS = 180


def customer_churn_flags(orders: DataFrame, records: DataFrame, after_days: int = CHURN_AFTER_DAYS) -> DataFrame:
    """Per buyer of current orders: last order time, whole days between it and the
    latest order time of all current orders, and whether that gap exceeds
    ``after_days``; with the buyer's latest-profile country for per-country counts."""
    current = current_orders(orders).filter(
        F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
    last = current.groupBy("customer_id").agg(F.max("order_timestamp").alias("_last"))
    # The latest of the buyers' last orders is the latest order overall.
    latest = last.agg(F.max("_last")).scalar()
    inactive = F.floor((latest - F.col("_last")) / F.lit(86400)).cast("int")
    return (last.join(buyer_countries(records), "customer_id", "left")
            .select("customer_id", "country_key", epoch_seconds_to_timestamp("_last").alias("last_order"),
                    inactive.alias("days_inactive"), (inactive > F.lit(after_days)).alias("churned")))


def name_counts(feed: DataFrame, column: str, rows: str) -> DataFrame:
    """Rows per country name, compared without case and outer spaces."""
    return (feed.select(normalized_key(column).alias("country_key")).where("country_key != ''")
            .groupBy("country_key").agg(F.count(F.lit(1)).alias(rows)))


def reference_name_gaps(counts: Mapping[str, DataFrame], rules: Sequence[JoinRule]) -> DataFrame:
    """Every country name of the feeds with its rows in each; 0 shows a gap.

    ``counts`` holds the ``name_counts`` of each feed under the names the join
    rules use.
    """
    left = counts[bare_name(rules[0].target_table)]
    joined = enrich(left, rules[0].join_source_alias,
                    [(counts[bare_name(r.join_table)], r.join_alias, r.join_type, r.join_condition) for r in rules])
    keys = [c for c in joined.columns if c.startswith("country_key")]
    return joined.select(F.coalesce(*keys).alias("country_key"),
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in joined.columns if c not in keys])


def town_register(towns: DataFrame) -> DataFrame:
    """One row per town name with its most frequent code and country."""
    named = towns.select(normalized_key("town").alias("town_key"), blank_to_null(normalized_key("country")).alias("country_key"),
                         blank_to_null(F.upper(F.trim("cod_town"))).alias("cod_town")).where("town_key != ''")
    return prevailing_values(named, "town_key", ["country_key", "cod_town"])
