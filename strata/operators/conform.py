"""Conforming raw tables into typed tables from column rules.

Each rule rewrites one column in place.  Dispatch, first match wins:

* ``source_field_type`` is ``json``: the text is parsed into the struct the
  rule's ``struct_fields`` declare (nesting included); without a field list
  the text stays as it is.
* ``cast_type`` is ``array_struct`` with ``struct_fields``: the array is
  exploded to one row per element, each a struct whose fields are picked by
  name and cast.  A null or empty array keeps one row with a null struct.
* ``struct_fields`` alone: an array of structs is retyped and renamed element
  by element, **by position** (field counts must match).
* otherwise a scalar cast to ``cast_type`` (any Spark type name, any case;
  empty means string).  Casting to string also trims spaces.

Malformed or overflowing input becomes null rather than failing the job,
whatever the session's ANSI setting.  All rules of a table fold into a single
projection, so conforming never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import epoch_seconds_to_timestamp, timestamp_literal
from strata.sources.rules import ColumnRule

STAMP_COLUMN = "ExtractedAt"
_LABELS = {"json_fields", "new_fields", "array_struct"}


def parse_type_name(name: str | None) -> T.DataType:
    """A Spark type from its SQL name, in any case; empty means string."""
    if name is None or not name.strip():
        return T.StringType()
    try:
        return T.DataType.fromDDL(name.strip())
    except Exception as exc:
        raise ValueError(f"unknown type name in column rule: {name!r}") from exc


def struct_type_of(struct_fields: str) -> T.StructType:
    """``name:TYPE,...`` (nested ``STRUCT<...>`` allowed) as a struct type."""
    try:
        dt = T.DataType.fromDDL(f"struct<{struct_fields}>")
    except Exception as exc:
        raise ValueError(f"invalid struct_fields in column rule: {struct_fields!r}") from exc
    assert isinstance(dt, T.StructType)
    return dt


def cast_scalar(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Lenient cast: bad or out-of-range input gives null, never an error."""
    if source == target:
        out = c
    elif isinstance(target, T.StringType):
        out = c.cast("string")
    elif isinstance(target, T.IntegralType) and isinstance(source, (T.StringType, T.FractionalType)):
        # Text goes through a decimal so '12.7' truncates to 12 instead of failing.
        as_long = F.trim(c.cast("string")).try_cast("decimal(38,9)").try_cast("bigint")
        out = as_long if isinstance(target, T.LongType) else as_long.try_cast(target)
    elif isinstance(target, T.TimestampType) and isinstance(source, T.IntegralType):
        out = epoch_seconds_to_timestamp(c)
    else:
        out = c.try_cast(target)
    if isinstance(target, T.StringType):
        out = F.trim(out)
    return out


@dataclass(frozen=True)
class CompiledRule:
    source: str
    target: str
    kind: str  # "json", "explode", "retype", "cast"
    expr: Column | None = None
    element_type: T.StructType | None = None


def _is_json(rule: ColumnRule) -> bool:
    return (rule.source_field_type or "").strip().lower() == "json"


def compile_rule(rule: ColumnRule, schema: T.StructType) -> CompiledRule:
    source = rule.source_column_name
    if source not in schema.fieldNames():
        raise ValueError(f"column rule names a missing column {source!r} of {rule.source_table!r}")
    dtype = schema[source].dataType
    target = rule.target_column_name or source
    c = F.col(f"`{source}`")
    fields = (rule.struct_fields or "").strip()
    cast_type = (rule.cast_type or "").strip()
    if _is_json(rule):
        if not fields:
            return CompiledRule(source, target, "cast", c)
        return CompiledRule(source, target, "json",
                            F.from_json(c.cast("string"), struct_type_of(fields), {"mode": "PERMISSIVE"}))
    if cast_type.lower() == "array_struct" and fields:
        return CompiledRule(source, target, "explode", element_type=struct_type_of(fields))
    if fields:
        target_type = T.ArrayType(struct_type_of(fields))
        return CompiledRule(source, target, "retype", c.try_cast(target_type))
    if cast_type.lower() in _LABELS:
        raise ValueError(f"rule for {source!r} has cast type {cast_type!r} but no struct_fields")
    return CompiledRule(source, target, "cast", cast_scalar(c, dtype, parse_type_name(cast_type)))


def explode_by_name(c: Column, element_type: T.StructType) -> Column:
    """One value per element: a struct of the named fields, cast; null for none."""
    def element(e: Column) -> Column:
        return F.when(e.isNotNull(), F.struct(*[
            e[f.name].try_cast(f.dataType).alias(f.name) for f in element_type.fields]))
    return F.explode_outer(F.transform(c, element))


def conform(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Apply one table's rules in order; unruled columns and column order are kept."""
    compiled = [compile_rule(r, df.schema) for r in rules]
    by_source: dict[str, CompiledRule] = {}
    for rule in compiled:
        if rule.source in by_source:
            raise ValueError(f"two column rules rewrite {rule.source!r}")
        by_source[rule.source] = rule
    projected = []
    explodes = []
    for name in df.columns:
        rule = by_source.get(name)
        if rule is None:
            projected.append(F.col(f"`{name}`"))
        elif rule.kind == "explode":
            projected.append(F.col(f"`{name}`").alias(rule.target))
            explodes.append(rule)
        else:
            projected.append(rule.expr.alias(rule.target))
    out = df.select(*projected)
    for rule in explodes:
        out = out.select(*[
            explode_by_name(F.col(f"`{n}`"), rule.element_type).alias(n) if n == rule.target
            else F.col(f"`{n}`") for n in out.columns])
    return out


def stamp(df: DataFrame, column: str = STAMP_COLUMN, as_of=None, overwrite: bool = True) -> DataFrame:
    """Set ``column`` to ``as_of`` (processing time when None).

    With ``overwrite`` False an existing column is kept, so rows that already
    carry their ingest time keep it.
    """
    if not overwrite and column in df.columns:
        return df
    value = F.current_timestamp() if as_of is None else timestamp_literal(as_of)
    return df.withColumn(column, value)


def stamp_if_missing(df: DataFrame, column: str = STAMP_COLUMN, as_of=None) -> DataFrame:
    return stamp(df, column, as_of, overwrite=False)


def conform_table(df: DataFrame, rules: Sequence[ColumnRule], as_of=None,
                  stamp_column: str | None = STAMP_COLUMN) -> DataFrame:
    """Conform by rules, then add the stamp column where the input lacks it."""
    out = conform(df, rules)
    if stamp_column:
        out = stamp_if_missing(out, stamp_column, as_of)
    return out
