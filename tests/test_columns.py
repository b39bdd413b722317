import hashlib

from pyspark.sql import functions as F

from strata.functions.columns import (
    email_domain,
    email_to_url,
    is_blank,
    keyed_choice,
    key_text,
    keyed_uniform,
    lenient_int,
    trim_spaces,
    utc_date_from_epoch,
)
from strata.functions.lookups import ISO_CODE_CHOICES
from strata.functions.sql import register_email_url


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_lenient_int(spark):
    values = [" 7 ", "12.7", "-3.9", "abc", "", None, "3000000000", "12,5", "2147483647", "-2147483648"]
    got = [r[0] for r in one_col(spark, values).select(lenient_int("v")).collect()]
    assert got == [7, 12, -3, None, None, None, None, None, 2147483647, -2147483648]


def test_trim_keeps_tabs(spark):
    got = [r[0] for r in one_col(spark, ["  a ", "\ta", None, ""]).select(trim_spaces("v")).collect()]
    assert got == ["a", "\ta", None, ""]


def test_blank(spark):
    got = [r[0] for r in one_col(spark, ["", "  ", "x", None]).select(is_blank("v")).collect()]
    assert got == [True, True, False, True]


def test_email_domain_and_url(spark):
    values = ["a@b.org", "a@b@c", "a@", "a", None]
    rows = one_col(spark, values).select(email_domain("v"), email_to_url("v")).collect()
    assert [r[0] for r in rows] == ["b.org", "b", "", None, None]
    assert [r[1] for r in rows] == ["https://www.b.org", "https://www.b", "https://www.", None, None]


def test_email_url_sql_function(spark):
    name = register_email_url(spark, "test")
    got = spark.sql(f"SELECT {name}('x@shop.example@old') AS u, {name}(NULL) AS n").first()
    assert got.u == "https://www.shop.example" and got.n is None


def test_keyed_choice_matches_formula(spark):
    ids = [1, 2, 3, 1000, 99999999999]
    df = spark.createDataFrame([(i,) for i in ids], "customer_id bigint")
    got = [r[0] for r in df.select(keyed_choice(ISO_CODE_CHOICES, "42", key_text([F.col("customer_id")]))).collect()]
    expected = []
    for i in ids:
        h = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16)
        expected.append(ISO_CODE_CHOICES[(h * 9) >> 32])
    assert got == expected


def test_keyed_uniform_range_and_stability(spark):
    df = spark.range(2000).withColumn("u", keyed_uniform("7", key_text([F.col("id")])))
    a = {r.id: r.u for r in df.collect()}
    b = {r.id: r.u for r in df.repartition(5).collect()}
    assert a == b
    assert all(0.0 <= u < 1.0 for u in a.values())


def test_utc_date_from_epoch_ignores_session_zone(spark):
    df = spark.createDataFrame([(86399,), (86400,), (-1,), (None,)], "t bigint")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r[0] for r in df.select(utc_date_from_epoch("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["1970-01-01", "1970-01-02", "1969-12-31", None]


def test_country_pick_sql_function_matches_dataframe_tag(spark):
    from strata.functions.sql import register_country_pick
    from strata.operators.customers import tag_iso_code
    name = register_country_pick(spark, "test")
    df = spark.range(1, 300).withColumnRenamed("id", "customer_id")
    df.createOrReplaceTempView("pick_ids")
    by_sql = {r.customer_id: r.c for r in spark.sql(
        f"SELECT customer_id, {name}(CAST(customer_id AS STRING)) AS c FROM pick_ids").collect()}
    spark.catalog.dropTempView("pick_ids")
    by_df = {r.customer_id: r.iso_code for r in tag_iso_code(df).collect()}
    assert by_sql == by_df
