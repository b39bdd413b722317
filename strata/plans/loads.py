"""Batch loads of landed files into raw tables.

Each load reads a whole landing folder and replaces the raw table, so a
rerun over the same files gives the same table rather than twice the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.books import BOOK_SCHEMA_DDL
from strata.operators.tables import insert_overwrite, replace_table
from strata.sources.files import query_temp_view, read_csv_raw, read_csv_typed, read_json, read_parquet


def load_customers_json(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Customer JSON exports to the raw customers table (schema inferred, times typed)."""
    replace_table(read_json(spark, landing), table)
    return spark.table(table)


def load_orders_parquet(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Landed order Parquet files, nested lines included, to the raw orders table."""
    replace_table(read_parquet(spark, landing, merge_schema=True), table)
    return spark.table(table)


def reload_orders_keep_schema(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Replace every row of an existing raw orders table, keeping its schema.

    Columns are taken by position from the files.
    """
    insert_overwrite(read_parquet(spark, landing, merge_schema=True), table)
    return spark.table(table)


def load_books_csv_unparsed(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Book exports read with default CSV options: one raw column per comma field."""
    replace_table(read_csv_raw(spark, landing), table)
    return spark.table(table)


def load_books_csv_typed(spark: SparkSession, landing: str, table: str,
                         view: str = "books_landed") -> DataFrame:
    """Book exports read with header, ';' and a declared schema, through a session view."""
    parsed = read_csv_typed(spark, landing, BOOK_SCHEMA_DDL, sep=";", header=True)
    replace_table(query_temp_view(parsed, view), table)
    return spark.table(table)
