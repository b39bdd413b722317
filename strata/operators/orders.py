"""Landed order rows: current orders, order lines and delivery checks.

Orders arrive in weekly files; an order may be delivered again later
(unchanged or corrected) and a file may repeat a row.  The current version
of an order is the row from the latest-landed file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import utc_date_from_epoch
from strata.operators.dedupe import latest_per_key

LATE_AFTER_SECONDS = 8 * 24 * 3600


def current_orders(orders: DataFrame) -> DataFrame:
    """Per order_id the row with the latest landed_at, then the greatest landing_file."""
    return latest_per_key(orders, ["order_id"],
                          [F.col("landed_at").desc_nulls_last(), F.col("landing_file").desc_nulls_last()])


def order_lines(orders: DataFrame, *keep: str) -> DataFrame:
    """One row per element of ``books`` with its 1-based ``line_no``; no row for empty orders."""
    return orders.select(*keep, F.posexplode("books").alias("_pos", "_line")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("_line.book_id").alias("book_id"), F.col("_line.quantity").alias("quantity"),
        F.col("_line.subtotal").alias("subtotal"))


def line_sums(orders: DataFrame) -> DataFrame:
    """Add line_qty and line_total, summed inside each row's array (0 when empty)."""
    zero = F.lit(0).cast("bigint")
    books = F.coalesce(F.col("books"), F.array())
    return (orders
            .withColumn("line_qty", F.aggregate(books, zero, lambda acc, x: acc + F.coalesce(x["quantity"], zero)))
            .withColumn("line_total", F.aggregate(books, zero, lambda acc, x: acc + F.coalesce(x["subtotal"], zero))))


def totals_mismatches(orders: DataFrame) -> DataFrame:
    """Distinct order rows whose header quantity or total disagrees with their lines."""
    summed = line_sums(orders)
    qty_ok = F.coalesce(F.col("quantity") == F.col("line_qty"), F.lit(False))
    total_ok = F.coalesce(F.col("total") == F.col("line_total"), F.lit(False))
    flagged = summed.withColumn("qty_ok", qty_ok).withColumn("total_ok", total_ok) \
        .filter(~(F.col("qty_ok") & F.col("total_ok")))
    # Filtering first means only disagreeing rows take part in the de-duplication shuffle.
    return flagged.dropDuplicates(orders.columns).select(
        "order_id", "landing_file", "quantity", "line_qty", "total", "line_total", "qty_ok", "total_ok")


def distinct_rows_per_file(orders: DataFrame, file_col: str = "landing_file") -> DataFrame:
    """Exact count of distinct rows per file, shuffling hashes rather than rows.

    Rows are grouped by (file, 64-bit hash of the whole row).  A row whose
    hash is unique within its file is distinct for certain; only rows in
    groups of two or more (real copies, or rare hash collisions) are
    compared in full.  Copies collapse in a map-side-combined aggregate, so
    even a group of copies holding a third of all rows stays cheap.
    """
    hashed = orders.withColumn("_h", F.xxhash64(*[F.col(f"`{c}`") for c in orders.columns]))
    groups = hashed.groupBy(file_col, "_h").agg(F.count(F.lit(1)).alias("_n"))
    singles = groups.filter(F.col("_n") == 1).groupBy(file_col).agg(F.count(F.lit(1)).alias("_singles"))
    shared = groups.filter(F.col("_n") > 1).select(file_col, "_h")
    compared = (hashed.join(shared, [file_col, "_h"], "left_semi").drop("_h").distinct()
                .groupBy(file_col).agg(F.count(F.lit(1)).alias("_compared")))
    return (singles.join(compared, file_col, "full_outer")
            .select(file_col, (F.coalesce("_singles", F.lit(0)) + F.coalesce("_compared", F.lit(0)))
                    .alias("_distinct")))


def landing_file_report(orders: DataFrame) -> DataFrame:
    """Per landing file: landed_at, rows, copies, re-delivered orders, late rows."""
    late = (F.unix_seconds(F.col("landed_at")) - F.col("order_timestamp")) > F.lit(LATE_AFTER_SECONDS)
    per_file = orders.groupBy("landing_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"))
    distinct_rows = distinct_rows_per_file(orders)
    file_time = per_file.select("landing_file", F.col("landed_at").alias("_file_landed"))
    pairs = orders.select("order_id", "landing_file").distinct().join(file_time, "landing_file")
    first_seen = pairs.withColumn(
        "_first", F.min("_file_landed").over(Window.partitionBy("order_id")))
    redelivered = (first_seen.filter(F.col("_file_landed") > F.col("_first"))
                   .groupBy("landing_file").agg(F.count(F.lit(1)).alias("redelivered")))
    return (per_file.join(distinct_rows, "landing_file", "left")
            .join(redelivered, "landing_file", "left")
            .select("landing_file", "landed_at", "rows",
                    (F.col("rows") - F.col("_distinct")).alias("copies"),
                    F.coalesce("redelivered", F.lit(0)).cast("bigint").alias("redelivered"),
                    "late_rows"))


def revenue_restatements(orders: DataFrame) -> DataFrame:
    """How each delivery changed the orders and revenue reported for each day.

    A delivery's row of an order takes back what the order's row before it
    counted for, and adds its own figures; days are then summed up from these
    changes alone, so no delivery needs the orders before it again.
    """
    delivery = ["landed_at", "landing_file"]
    versions = orders.groupBy("order_id", *delivery).agg(F.max(F.struct("order_timestamp", "total")).alias("now"))
    before = F.lag("now").over(Window.partitionBy("order_id").orderBy(*delivery))
    changed = versions.withColumn("was", before).where(~F.col("now").eqNullSafe(F.col("was")))

    def counted(version: str, sign: int) -> Column:
        total = F.coalesce(F.col(f"{version}.total"), F.lit(0))
        return F.struct(utc_date_from_epoch(f"{version}.order_timestamp").alias("order_date"),
                        F.lit(sign).cast("bigint").alias("orders"), (sign * total).cast("bigint").alias("revenue"))

    daily = (changed.select(*delivery, F.inline(F.array(counted("now", 1), counted("was", -1))))
             .where("order_date IS NOT NULL").groupBy(*delivery, "order_date")
             .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
             .where("orders != 0 OR revenue != 0"))
    # One row per delivery and day: a day's window holds at most as many rows as there are deliveries.
    so_far = Window.partitionBy("order_date").orderBy(*delivery).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = {c: F.sum(c).over(so_far) for c in ("orders", "revenue")}
    figures = [column.alias(f"{c}_{when}") for c, total in after.items()
               for when, column in (("before", total - F.col(c)), ("after", total))]
    return daily.select(*delivery, "order_date", *figures)


LISTED_BOOKS = 1_000


def with_known_books(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``books_known``: whether every line of the order names a book of the catalog.

    Each row checks its own lines, so no row is repeated.  Up to ``LISTED_BOOKS``
    ids missing from the catalog go into the check itself; more of them travel
    back to the orders as one short list per order.
    """
    ids = F.transform("books", lambda line: line["book_id"])
    named = orders.select("order_id", F.explode(ids).alias("book_id")).where("book_id IS NOT NULL")
    missing = named.select("book_id").distinct().join(catalog, "book_id", "left_anti")
    listed = [r.book_id for r in missing.limit(LISTED_BOOKS + 1).collect()]
    if len(listed) <= LISTED_BOOKS:
        unlisted = F.exists(ids, lambda book: book.isNull() | book.isin(listed))
        return orders.withColumn("books_known", ~F.coalesce(unlisted, F.lit(False)))
    per_order = named.join(missing, "book_id").groupBy("order_id").agg(F.collect_set("book_id").alias("_missing"))
    unknown = F.exists(ids, lambda book: book.isNull() | F.coalesce(F.array_contains("_missing", book), F.lit(False)))
    return (orders.join(per_order, "order_id", "left")
            .withColumn("books_known", ~F.coalesce(unknown, F.lit(False))).drop("_missing"))
