"""Book catalog exports: raw CSV text lines to validated, current catalog rows.

An export is a ``;``-separated text file whose first line is a header.  A
title may be double-quoted and then contain ``;``.  Lines are parsed with
Spark string functions (a split that ignores separators inside quotes), so
parsing runs in the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedupe import latest_per_key

BOOK_FIELDS = ["book_id", "title", "author", "category", "price"]
BOOK_SCHEMA_DDL = "book_id string, title string, author string, category string, price double"
# A ';' followed by an even number of double quotes up to the end of the line
# lies outside any quoted field.
_SEPARATOR_OUTSIDE_QUOTES = ';(?=(?:[^"]*"[^"]*")*[^"]*$)'
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def split_fields(line: Column) -> Column:
    return F.split(line, _SEPARATOR_OUTSIDE_QUOTES, -1)


def clean_field(field: Column) -> Column:
    """Trim spaces, unquote a quoted field (``""`` is a quote), trim again; '' is null."""
    t = F.trim(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
    value = F.trim(F.when(quoted, inner).otherwise(t))
    return F.when(value != F.lit(""), value)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Every data line of every export with its fields and whether it is a valid book.

    Header lines (line 1 of each file) and lines empty after trimming spaces
    are skipped.  ``reason`` is the first failing check of 'field_count'
    (not exactly 5 fields), 'book_id' (empty id) and 'price' (not a plain
    decimal with '.'), or null for a valid line.
    """
    data = lines.filter((F.col("line_no") != 1) & (F.trim(F.col("line")) != F.lit("")))
    fields = split_fields(F.col("line"))
    parsed = data.select(
        "export_file", "line_no",
        F.size(fields).alias("_n"),
        *[clean_field(F.get(fields, i)).alias(name) for i, name in enumerate(BOOK_FIELDS)])
    reason = (F.when(F.col("_n") != 5, F.lit("field_count"))
              .when(F.col("book_id").isNull(), F.lit("book_id"))
              .when(~F.coalesce(F.col("price").rlike(_PLAIN_DECIMAL), F.lit(False)), F.lit("price")))
    return (parsed.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .withColumn("price", F.when(F.col("valid"), F.col("price").cast("double")))
            .drop("_n"))


def line_validity(parsed: DataFrame) -> DataFrame:
    return parsed.select("export_file", F.col("line_no").cast("int").alias("line_no"), "valid", "reason")


def valid_books(parsed: DataFrame) -> DataFrame:
    return parsed.filter("valid")


def quarantined_lines(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """The raw text of every invalid line with its reason."""
    bad = parsed.filter(~F.col("valid")).select("export_file", "line_no", "reason")
    return lines.join(bad, ["export_file", "line_no"], "inner")


def latest_catalog(parsed: DataFrame) -> DataFrame:
    """One row per book_id: the valid line of the newest export (then last line)."""
    newest = latest_per_key(valid_books(parsed), ["book_id"],
                            [F.col("export_file").desc(), F.col("line_no").desc()])
    return newest.select(*BOOK_FIELDS)


def price_changes(parsed: DataFrame) -> DataFrame:
    """Each export whose price for a book differs from that book's previous export."""
    per_export = latest_per_key(valid_books(parsed), ["book_id", "export_file"],
                                [F.col("line_no").desc()])
    w = Window.partitionBy("book_id").orderBy("export_file")
    with_prev = per_export.select("book_id", "export_file", "price",
                                  F.lag("price").over(w).alias("old_price"))
    return (with_prev.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
            .select("book_id", "export_file", "old_price", F.col("price").alias("new_price")))
