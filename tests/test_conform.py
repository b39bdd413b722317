import pytest
from pyspark.sql import functions as F

from strata.operators.conform import conform, conform_table, parse_type_name
from strata.plans.layers import group_column_rules
from strata.sources.rules import ColumnRule, load_column_rules, resolve_rule_environment


def rule(column, cast_type="string", field_type="string", struct_fields=None, target=None, table="t",
         source_table="raw", schema="silver_{env}"):
    return ColumnRule("shop", "bronze_dev", source_table, column, field_type, "shop", schema, table,
                      target or column, "ExtractedAt", cast_type, struct_fields)


def test_cast_to_int_is_lenient(spark):
    df = spark.createDataFrame([(" 7 ",), ("12.7",), ("abc",), ("",), ("3000000000",)], "v string")
    got = [r.v for r in conform(df, [rule("v", "INT")]).collect()]
    assert got == [7, 12, None, None, None]


def test_string_rule_trims_spaces_only(spark):
    df = spark.createDataFrame([("  a ",), ("\ta",), (None,), ("",)], "v string")
    got = [r.v for r in conform(df, [rule("v", "String")]).collect()]
    assert got == ["a", "\ta", None, ""]


def test_empty_cast_type_means_string(spark):
    df = spark.createDataFrame([(5,)], "v int")
    out = conform(df, [rule("v", "")])
    assert out.schema["v"].dataType.simpleString() == "string"


def test_unknown_type_is_an_error(spark):
    with pytest.raises(ValueError):
        parse_type_name("not_a_type")


def test_integer_to_timestamp_is_epoch_seconds(spark):
    df = spark.createDataFrame([(0,), (86400,), (None,)], "v bigint")
    got = [r.v for r in conform(df, [rule("v", "timestamp")]).select(F.unix_seconds("v").alias("v")).collect()]
    assert got == [0, 86400, None]


def test_json_rule_builds_declared_nesting(spark):
    fields = "first_name:STRING,address:STRUCT<city:STRING,country:STRING>"
    # Made-up profile text for the test, including malformed and empty input.
    df = spark.createDataFrame([
        ('{"first_name":"Ana","address":{"city":"Roma","country":"Italia"}}',),
        ('{"First_Name":"Ana"}',),
        ("{bad",),
        ("",),
        (None,),
    ], "p string")
    out = conform(df, [rule("p", "json_fields", "json", fields)]).collect()
    assert out[0].p.first_name == "Ana" and out[0].p.address.country == "Italia"
    assert out[1].p.first_name is None
    assert out[2].p is not None and out[2].p.first_name is None and out[2].p.address is None
    assert out[3].p is None and out[4].p is None


def test_json_rule_without_fields_keeps_text(spark):
    df = spark.createDataFrame([('{"a":1}',)], "p string")
    assert conform(df, [rule("p", "json_fields", "json", None)]).first().p == '{"a":1}'


def test_array_struct_is_retyped_by_position(spark):
    df = spark.createDataFrame([([(1, 2)],), ([],), (None,)], "a array<struct<p:int,q:int>>")
    out = conform(df, [rule("a", "new_fields", "array_struct", "q:INT,p:INT")]).collect()
    assert out[0].a[0].q == 1 and out[0].a[0].p == 2
    assert out[1].a == [] and out[2].a is None


def test_explode_keeps_empty_and_null_arrays(spark):
    df = spark.createDataFrame([(1, [("b1", 2, 5), ("b2", 1, -3)]), (2, []), (3, None)],
                               "id int, books array<struct<book_id:string,quantity:bigint,subtotal:bigint>>")
    out = conform(df, [rule("books", "array_struct", "array_struct",
                            "book_id:STRING,quantity:INT,subtotal:DOUBLE", target="line")])
    rows = sorted(out.collect(), key=lambda r: (r.id, r.line.book_id if r.line else ""))
    assert [r.id for r in rows] == [1, 1, 2, 3]
    assert rows[0].line.book_id == "b1" and rows[0].line.subtotal == 5.0
    assert rows[2].line is None and rows[3].line is None
    assert out.schema["line"].dataType.simpleString() == "struct<book_id:string,quantity:int,subtotal:double>"


def test_unruled_columns_and_order_are_kept(spark):
    df = spark.createDataFrame([(" x ", 1, "k")], "a string, b int, c string")
    out = conform_table(df, [rule("a")], as_of="2026-01-01T00:00:00Z")
    assert out.columns == ["a", "b", "c", "ExtractedAt"]
    assert out.first().a == "x"


def test_existing_stamp_is_kept(spark):
    df = spark.createDataFrame([("x",)], "a string").withColumn("ExtractedAt", F.lit("2020-01-01").cast("timestamp"))
    out = conform_table(df, [rule("a")], as_of="2026-01-01T00:00:00Z")
    assert str(out.first().ExtractedAt).startswith("2020-01-01")


def test_rules_for_one_target_must_share_a_source():
    with pytest.raises(ValueError):
        group_column_rules([rule("a", source_table="x"), rule("b", source_table="y")])


def test_target_column_name_renames(spark):
    df = spark.createDataFrame([(" x ",)], "a string")
    assert conform(df, [rule("a", target="b")]).columns == ["b"]


def test_rule_table_env_resolution(spark, small):
    rules_df = spark.read.parquet(f"{small}/column_rules.parquet")
    rules = load_column_rules(rules_df, "prod")
    assert len(rules) == 27
    assert rules[0].source_schema == "bronze_prod" and rules[0].target_schema == "silver_prod"
    assert rules[10].cast_type == ""
    joins = spark.read.parquet(f"{small}/join_rules.parquet")
    rows = resolve_rule_environment(rules_df, joins, "prod").collect()
    assert len(rows) == 27 * 12 + 3 * 7
    assert {r.value for r in rows if r.field == "enriched_table_name"} >= {"shop.silver_prod.customers_silver"}
    assert not any("{env}" in (r.value or "") for r in rows if r.field in ("source_schema", "join_table"))


def test_rule_table_from_header_csv(spark, tmp_path):
    from strata.sources.rules import read_rule_csv
    header = ("source_catalog,source_schema,source_table,source_column_name,source_field_type,target_catalog,"
              "target_schema,target_table,target_column_name,partition_column,cast_type,struct_fields")
    path = tmp_path / "rules.csv"
    path.write_text(header + "\nshop,bronze_{env},raw,v,string,shop,silver_{env},t,v,ExtractedAt,INT,\n")
    [only] = load_column_rules(read_rule_csv(spark, str(path)), "qa")
    assert (only.source_schema, only.target_schema, only.cast_type, only.struct_fields) == (
        "bronze_qa", "silver_qa", "INT", None)
