"""Batch readers for landed files and catalog tables.

Each reader returns a lazy DataFrame, so column pruning and filter pushdown
reach the scan when the caller selects or filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_json(spark: SparkSession, path: str, infer_timestamps: bool = True,
              **options) -> DataFrame:
    """JSON-lines files with an inferred schema; ISO-8601 text may become timestamps."""
    reader = spark.read.option("inferTimestamp", str(infer_timestamps).lower())
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Parquet files, nested columns included; ``merge_schema`` unions file schemas."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """CSV with Spark's defaults: comma-separated, no header, columns _c0, _c1, ..."""
    return spark.read.csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: str, sep: str = ";",
                   header: bool = True, **options) -> DataFrame:
    """CSV with a declared schema; cells that do not fit their type read as null."""
    reader = spark.read.option("mode", "PERMISSIVE")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path, schema=schema, sep=sep, header=header)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def query_temp_view(df: DataFrame, view_name: str, sql: str | None = None) -> DataFrame:
    """Name ``df`` as a session view and select from it in SQL (all rows by default)."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(sql or f"SELECT * FROM `{view_name}`")


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder holding ``{name}.parquet`` datasets."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
