"""The rule-driven layers: conform every target, fill, enrich every left table.

``conform_all`` runs each target of the column rules: read its source, apply
its rules in table order, optionally apply fills, stamp and replace the
conformed table (partitioned by the rules' partition column).
``enrich_all`` runs each left table of the join rules: join in rule order,
restamp, and replace the enriched table.  Rules are collected once; data is
never collected.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.operators.conform import STAMP_COLUMN, conform_table, parse_type_name, stamp
from strata.operators.enrich import enrich
from strata.operators.tables import replace_read_table, replace_table
from strata.sources.files import read_table
from strata.sources.rules import ColumnRule, JoinRule, Namespace, bare_name

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Target:
    schema: str | None
    table: str
    source_schema: str | None
    source_table: str
    partition_column: str | None
    rules: tuple[ColumnRule, ...]


def group_column_rules(rules: Sequence[ColumnRule]) -> list[Target]:
    """Targets in order of first appearance; rules keep table order.

    Rules of one target must agree on its source and partition column.
    """
    groups: OrderedDict[tuple, list[ColumnRule]] = OrderedDict()
    for rule in rules:
        groups.setdefault((rule.target_schema, rule.target_table), []).append(rule)
    targets = []
    for (schema, table), members in groups.items():
        sources = {(r.source_catalog, r.source_schema, r.source_table) for r in members}
        parts = {(r.partition_column or "").strip() for r in members}
        if len(sources) > 1:
            raise ValueError(f"column rules for {schema}.{table} disagree on the source: {sorted(map(str, sources))}")
        if len(parts) > 1:
            raise ValueError(f"column rules for {schema}.{table} disagree on the partition column")
        first = members[0]
        targets.append(Target(schema, table, first.source_schema, first.source_table,
                              parts.pop() or None, tuple(members)))
    return targets


def conform_target(spark: SparkSession, target: Target, namespace: Namespace, as_of=None,
                   source: DataFrame | None = None, fill: Transform | None = None) -> tuple[str, DataFrame]:
    """Conform one target and replace its table; returns (table name, written table)."""
    raw = source if source is not None else read_table(spark, namespace.table(target.source_schema, target.source_table))
    out = conform_table(raw, target.rules, as_of, stamp_column=None)
    if fill is not None:
        out = fill(out)
    if target.partition_column:
        out = stamp(out, target.partition_column, as_of, overwrite=False)
    name = namespace.table(target.schema, target.table)
    replace_table(out, name, partition_by=target.partition_column)
    return name, spark.table(name)


def conform_all(spark: SparkSession, rules: Sequence[ColumnRule], namespace: Namespace, as_of=None,
                sources: Mapping[str, DataFrame] | None = None,
                fills: Mapping[str, Transform] | None = None) -> DataFrame:
    """Conform every target; one report row per target (rows and columns written).

    ``sources`` may supply a target's raw input by target name instead of
    reading the source table; ``fills`` apply per target before the write,
    so each conformed table is written once.
    """
    targets = group_column_rules(rules)
    for t in targets:  # every type name is checked before anything is written
        for r in t.rules:
            if not (r.struct_fields or "").strip() and (r.source_field_type or "").lower() != "json":
                parse_type_name(r.cast_type)
    report = []
    for t in targets:
        _, written = conform_target(spark, t, namespace, as_of,
                                    (sources or {}).get(t.table), (fills or {}).get(t.table))
        report.append((t.table, written.count(), len(written.columns)))
    schema = T.StructType([T.StructField("target_table", T.StringType()),
                           T.StructField("rows_written", T.LongType()),
                           T.StructField("columns_written", T.IntegerType())])
    return spark.createDataFrame(report, schema)


def group_join_rules(rules: Sequence[JoinRule]) -> OrderedDict[str, list[JoinRule]]:
    groups: OrderedDict[str, list[JoinRule]] = OrderedDict()
    for rule in rules:
        groups.setdefault(rule.target_table, []).append(rule)
    for target, members in groups.items():
        if len({r.join_source_alias for r in members}) > 1:
            raise ValueError(f"join rules for {target} use different source aliases")
    return groups


def enrich_target(spark: SparkSession, target: str, rules: Sequence[JoinRule], namespace: Namespace,
                  as_of=None, add_extracted_at: bool = True,
                  tables: Mapping[str, DataFrame] | None = None) -> tuple[str, DataFrame]:
    """Join one left table by its rules and replace the enriched table.

    Without an enriched table name the left table itself is replaced.
    """
    if not rules:
        raise ValueError(f"no join rules for {target}")
    tables = tables or {}

    def load(qualified: str) -> DataFrame:
        given = tables.get(bare_name(qualified))
        return given if given is not None else read_table(spark, namespace.resolve(qualified))

    left = load(target)
    steps = [(load(r.join_table), r.join_alias, r.join_type, r.join_condition) for r in rules]
    out = enrich(left, rules[0].join_source_alias, steps)
    if add_extracted_at:
        out = stamp(out, STAMP_COLUMN, as_of)
    output = rules[0].enriched_table_name or target
    name = namespace.resolve(output)
    if output == target:
        replace_read_table(out, name)
    else:
        replace_table(out, name)
    return name, spark.table(name)


def enrich_all(spark: SparkSession, rules: Sequence[JoinRule], namespace: Namespace, as_of=None,
               add_extracted_at: bool = True, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Enrich every left table; one report row per left table."""
    report = []
    for target, members in group_join_rules(rules).items():
        _, written = enrich_target(spark, target, members, namespace, as_of, add_extracted_at, tables)
        report.append((bare_name(target), bare_name(members[0].enriched_table_name or target),
                       written.count(), len(written.columns)))
    schema = T.StructType([T.StructField("target_table", T.StringType()),
                           T.StructField("enriched_table", T.StringType()),
                           T.StructField("rows_written", T.LongType()),
                           T.StructField("columns_written", T.IntegerType())])
    return spark.createDataFrame(report, schema)
