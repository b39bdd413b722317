"""Rule tables: column rules drive conforming, join rules drive enrichment.

Rule tables are small, fixed configuration.  They are read once, the
environment placeholder is resolved in their name fields, and the rows are
kept in table order as frozen dataclasses that the operators compile into
Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ENV_PLACEHOLDER = "{env}"

COLUMN_RULE_FIELDS = [
    "source_catalog", "source_schema", "source_table", "source_column_name",
    "source_field_type", "target_catalog", "target_schema", "target_table",
    "target_column_name", "partition_column", "cast_type", "struct_fields",
]
JOIN_RULE_FIELDS = [
    "target_table", "join_table", "join_alias", "join_type", "join_condition",
    "join_source_alias", "enriched_table_name",
]
# Fields that hold table or schema names and so may carry the placeholder.
NAME_FIELDS = {"source_schema", "target_schema", "target_table", "join_table",
               "enriched_table_name"}


@dataclass(frozen=True)
class ColumnRule:
    source_catalog: str | None
    source_schema: str | None
    source_table: str | None
    source_column_name: str
    source_field_type: str | None
    target_catalog: str | None
    target_schema: str | None
    target_table: str
    target_column_name: str | None
    partition_column: str | None
    cast_type: str | None
    struct_fields: str | None


@dataclass(frozen=True)
class JoinRule:
    target_table: str
    join_table: str
    join_alias: str
    join_type: str
    join_condition: str
    join_source_alias: str
    enriched_table_name: str | None


def substitute_env(value: str | None, env: str) -> str | None:
    return None if value is None else value.replace(ENV_PLACEHOLDER, env)


def _with_positions(df: DataFrame) -> DataFrame:
    # The scan keeps file order within and across partitions, so the generated
    # id orders rows as they stand in the table.
    return df.withColumn("_pos", F.monotonically_increasing_id())


def _collect_rules(df: DataFrame, cls, env: str):
    names = [f.name for f in fields(cls)]
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"rule table lacks fields {missing}")
    rows = _with_positions(df.select(*names)).orderBy("_pos").collect()
    out = []
    for row in rows:
        values = {n: row[n] for n in names}
        for n in names:
            if n in NAME_FIELDS:
                values[n] = substitute_env(values[n], env)
        out.append(cls(**values))
    return out


def load_column_rules(df: DataFrame, env: str = "dev") -> list[ColumnRule]:
    """Column rules in table order with ``{env}`` resolved."""
    return _collect_rules(df, ColumnRule, env)


def load_join_rules(df: DataFrame, env: str = "dev") -> list[JoinRule]:
    """Join rules in table order with ``{env}`` resolved."""
    return _collect_rules(df, JoinRule, env)


def read_rule_csv(spark: SparkSession, path: str) -> DataFrame:
    """A rule table kept as a header CSV file; every field is text."""
    return spark.read.csv(path, header=True, inferSchema=False)


def resolve_rule_fields(df: DataFrame, kind: str, field_names: list[str], env: str) -> DataFrame:
    """One row per (rule, field): rule_kind, 1-based rule_no, field, value.

    The placeholder is replaced only in name fields; other text is unchanged
    and null stays null.
    """
    positioned = _with_positions(df.select(*field_names))
    # Rule tables are fixed configuration of a few rows, so numbering them in
    # one ordered window is cheap.
    numbered = positioned.withColumn("rule_no", F.row_number().over(Window.orderBy("_pos")))
    values = [
        F.replace(F.col(n), F.lit(ENV_PLACEHOLDER), F.lit(env)) if n in NAME_FIELDS else F.col(n)
        for n in field_names
    ]
    pairs = F.array(*[F.struct(F.lit(n).alias("field"), v.cast("string").alias("value"))
                      for n, v in zip(field_names, values)])
    return (numbered.select(F.lit(kind).alias("rule_kind"), F.col("rule_no").cast("int").alias("rule_no"),
                            F.inline(pairs)))


def resolve_rule_environment(column_rules: DataFrame, join_rules: DataFrame,
                             env: str = "dev") -> DataFrame:
    """Both rule tables as (rule_kind, rule_no, field, value) rows with ``{env}`` resolved."""
    return (resolve_rule_fields(column_rules, "column", COLUMN_RULE_FIELDS, env)
            .unionByName(resolve_rule_fields(join_rules, "join", JOIN_RULE_FIELDS, env)))


@dataclass(frozen=True)
class Namespace:
    """Maps rule names (catalog.schema.table) to session table names.

    Rule catalogs name the deployment's catalog; the tables live in the
    session catalog, in one database per rule schema, optionally prefixed so
    that independent runs do not share tables.
    """

    prefix: str = ""

    def database(self, schema: str) -> str:
        return f"{self.prefix}{schema}"

    def table(self, schema: str | None, table: str) -> str:
        if not schema:
            return f"`{table}`"
        return f"`{self.database(schema)}`.`{table}`"

    def resolve(self, qualified: str) -> str:
        """``catalog.schema.table``, ``schema.table`` or ``table`` to a session name."""
        parts = [p.strip("`") for p in qualified.split(".")]
        if len(parts) == 1:
            return self.table(None, parts[0])
        return self.table(parts[-2], parts[-1])

    def ensure_databases(self, spark: SparkSession, schemas, location_root: str | None = None) -> None:
        for schema in sorted(set(schemas)):
            db = self.database(schema)
            if location_root:
                spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location_root}/{db}'")
            else:
                spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def bare_name(qualified: str) -> str:
    return qualified.split(".")[-1].strip("`")
