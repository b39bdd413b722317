"""Rule-driven layers: conform every target, enrich every left table, user transforms."""

import uuid

import pytest
from pyspark.sql import functions as F

from strata.operators.tables import replace_table
from strata.plans import layers
from strata.sources.rules import ColumnRule, JoinRule, Namespace


@pytest.fixture()
def ns(spark, tmp_path):
    space = Namespace(f"l{uuid.uuid4().hex[:6]}_")
    space.ensure_databases(spark, ["bronze_dev", "silver_dev"], str(tmp_path))
    return space


def rule(table, column, cast_type="string", partition="ExtractedAt", source="raw"):
    return ColumnRule("shop", "bronze_dev", source, column, "string", "shop", "silver_dev", table, column,
                      partition, cast_type, None)


def test_conform_all_writes_each_target_once(spark, ns):
    replace_table(spark.createDataFrame([(" a ", "1"), ("b", "x")], "name string, n string"),
                  ns.table("bronze_dev", "raw"))
    report = layers.conform_all(spark, [rule("t1", "name"), rule("t1", "n", "INT"), rule("t2", "name", partition="")],
                                ns, as_of="2026-01-01T00:00:00Z")
    assert {(r.target_table, r.rows_written, r.columns_written) for r in report.collect()} == {("t1", 2, 3), ("t2", 2, 2)}
    t1 = spark.table(ns.table("silver_dev", "t1"))
    assert sorted((r.name, r.n) for r in t1.collect()) == [("a", 1), ("b", None)]
    assert spark.table(ns.table("silver_dev", "t2")).columns == ["name", "n"]


def test_conform_all_rejects_unknown_types_before_writing(spark, ns):
    replace_table(spark.createDataFrame([("a",)], "name string"), ns.table("bronze_dev", "raw"))
    with pytest.raises(ValueError):
        layers.conform_all(spark, [rule("t1", "name"), rule("t2", "name", "nonsense")], ns)
    assert not spark.catalog.tableExists(f"{ns.database('silver_dev')}.t1")


def test_enrich_all_by_rules(spark, ns):
    stamp = F.lit("2020-01-01").cast("timestamp")
    replace_table(spark.createDataFrame([(1, "IT"), (2, "XX"), (3, None)], "id int, iso string")
                  .withColumn("ExtractedAt", stamp), ns.table("silver_dev", "people"))
    replace_table(spark.createDataFrame([("IT", "Italia")], "code string, Country string")
                  .withColumn("ExtractedAt", stamp), ns.table("silver_dev", "country"))
    rules = [JoinRule("shop.silver_dev.people", "shop.silver_dev.country", "country", "Left",
                      "people.iso = country.code", "people", "shop.silver_dev.people_silver")]
    report = layers.enrich_all(spark, rules, ns, as_of="2026-01-01T00:00:00Z").collect()
    assert [(r.target_table, r.enriched_table, r.rows_written, r.columns_written) for r in report] == [
        ("people", "people_silver", 3, 6)]
    out = spark.table(ns.table("silver_dev", "people_silver"))
    assert out.columns == ["id", "iso", "ExtractedAt", "code", "Country", "ExtractedAt_country"]
    rows = {r.id: r for r in out.collect()}
    assert rows[1].Country == "Italia" and rows[2].Country is None
    assert str(rows[1].ExtractedAt).startswith("2026-01-01") and str(rows[1].ExtractedAt_country).startswith("2020")


def test_enrich_without_rules_is_an_error(spark, ns):
    with pytest.raises(ValueError):
        layers.enrich_target(spark, "shop.silver_dev.people", [], ns)
