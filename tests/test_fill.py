import pytest
from strata.plans.shop import fill_currency


def country_rows(spark, rows):
    return spark.createDataFrame(rows, "Country string, country_code string, Oceans string")


def test_uniform_fill_range_determinism_and_idempotence(spark):
    rows = [(f"c{i % 7}", "EUR", None if i % 3 == 0 else i, f"f{i}") for i in range(600)]
    df = spark.createDataFrame(rows, "country string, currency string, value int, landing_file string")
    a = {r.landing_file: r.value for r in fill_currency(df).collect()}
    b = {r.landing_file: r.value for r in fill_currency(df.repartition(7)).collect()}
    assert a == b
    drawn = [a[f"f{i}"] for i in range(0, 600, 3)]
    assert all(5 <= v <= 100 for v in drawn)
    assert len(set(drawn)) > 30
    assert all(a[f"f{i}"] == i for i in range(600) if i % 3)
    again = {r.landing_file: r.value for r in fill_currency(fill_currency(df)).collect()}
    assert again == a
