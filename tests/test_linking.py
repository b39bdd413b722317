"""Account groups, erasure, gates, bands and registers on small made-up rows."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from strata.operators import customers, orders
from strata.operators.tables import fill_table, replace_table, rewrite_in_place
from strata.plans import reports, shop, table_jobs

UTC = dt.timezone.utc


@pytest.fixture()
def db(spark, tmp_path):
    name = f"l_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/db'")
    return name


def plain_groups(rows):
    """Union of customers by shared address, one pair of neighbours at a time."""
    group = {c: c for c, _ in rows}

    def root(c):
        while group[c] != c:
            c = group[c]
        return c

    holder = {}
    for c, email in rows:
        key = (email or "").strip(" ").lower()
        if key:
            a, b = root(c), root(holder.setdefault(key, c))
            group[max(a, b)] = min(a, b)
    found = {c: root(c) for c in group}
    return {(c, g, list(found.values()).count(g)) for c, g in found.items()}


def test_linked_accounts(spark):
    rng = random.Random(2)
    # A chain of 150 customers, an address of 200 more, blanks and chance links.
    chain = [(c + d, f" Link{c}@x ") for c in range(1000, 1150) for d in (0, 1)]
    common = [(c, rng.choice(["Shop@X", "shop@x "])) for c in range(2000, 2200)]
    loose = [(rng.randrange(300), rng.choice([None, "", "  ", f"m{rng.randrange(400)}@é"])) for _ in range(500)]
    rows = [*chain, *common, *loose, loose[0]]
    records = spark.createDataFrame(rows, "customer_id bigint, email string")
    assert {tuple(r) for r in customers.linked_accounts(records, parts=3).collect()} == plain_groups(rows)
    assert customers.linked_accounts(records.limit(0)).count() == 0


def test_known_books(spark):
    rows = [(1, ["B1"]), (1, ["B1", "B9"]), (2, []), (3, None), (4, [None]), (5, ["b1"]), (6, ["B2", "B1"]), (6, ["B2", "B1"])]
    delivered = spark.createDataFrame(
        [(i, books if books is None else [(b,) for b in books]) for i, books in rows], "order_id bigint, books array<struct<book_id:string>>")
    catalog = spark.createDataFrame([("B1",), ("B2",)], "book_id string")
    got = orders.with_known_books(delivered, catalog).collect()
    assert sorted((r.order_id, r.books_known) for r in got) == [
        (1, False), (1, True), (2, True), (3, True), (4, False), (5, False), (6, True), (6, True)]


def test_erasure_reaches_every_table_and_settles(spark, db):
    day = lambda n: dt.datetime(2025, 1, n, tzinfo=UTC)
    records = spark.createDataFrame(
        [(1, "a", "p", day(1)), (1, "b", "q", day(9)), (2, "c", "r", day(2)), (3, "d", "s", None), (4, "e", "t", None)],
        "customer_id bigint, email string, profile string, updated timestamp")
    bought = spark.createDataFrame([(3, int(day(8).timestamp())), (2, int(day(7).timestamp())), (None, int(day(9).timestamp()))],
                                   "customer_id bigint, order_timestamp bigint")
    active = customers.active_customers(records, bought, "2025-01-08T00:00:00Z")
    tables = [f"{db}.raw", f"{db}.conformed"]
    replace_table(records, tables[0])
    replace_table(records.withColumn("customer_id", F.col("customer_id").cast("string")), tables[1], partition_by="updated")
    for _ in range(2):
        table_jobs.erase_inactive_customers(spark, tables, active)
        for name in tables:
            held = spark.table(name)
            assert sorted((int(r.customer_id), r.email, r.profile) for r in held.where("email IS NOT NULL").collect()) == [
                (1, "a", "p"), (1, "b", "q"), (3, "d", "s")]
            assert held.count() == 5 and held.where("profile IS NULL").count() == 2
            assert held.select("updated").distinct().count() == 4


def test_rewrite_keeps_partitions_and_leaves_no_second_table(spark, db):
    name = f"`{db}`.`t`"
    replace_table(spark.range(10).withColumn("p", F.col("id") % 3), name, partition_by="p")
    for turn in range(1, 3):
        rewrite_in_place(spark, name, lambda df: df.where("p > 0").withColumn("id", F.col("id") + 1))
        assert sorted(r.id for r in spark.table(name).collect()) == [i + turn for i in (1, 2, 4, 5, 7, 8)]
        assert spark.table(name).where("p = 1").count() == 3 and spark.sql(f"SHOW PARTITIONS {name}").count() == 2
    assert [t.name for t in spark.catalog.listTables(db)] == ["t"]


def test_register_is_one_of_many_transforms(spark, db):
    rows = [("Roma ", "Italia", "FCO"), ("roma", "italia", "fco"), ("ROMA", None, "CIA"), ("\tRoma", "x", None), ("", "y", "Z"), (None, "y", "Z"),
            ("Quito", "b", "Q2"), ("quito", "a", "Q1")]
    replace_table(spark.createDataFrame(rows, "town string, country string, cod_town string"), f"{db}.towns")
    for transform, want in ((reports.town_register, {("roma", "italia", "FCO", 3), ("\troma", "x", None, 1), ("quito", "a", "Q1", 2)}),
                            (lambda df: df.where("town = 'roma'"), {("roma", "italia", "fco")})):
        assert {tuple(r) for r in fill_table(spark, f"{db}.towns", transform, f"{db}.register").collect()} == want
        assert {tuple(r) for r in spark.table(f"{db}.towns").collect()} == set(rows)


def test_drawn_code_only_without_a_known_country(spark):
    def profile(country):
        return f'{{"address": {{"country": "{country}"}}}}'

    day = lambda n: dt.datetime(2025, 1, n, tzinfo=UTC)
    rows = [(1, profile(" ITALIA"), day(1)), (1, profile("Narnia"), day(2)), (2, profile("suiza"), day(1)), (2, profile("Brasil"), day(1)),
            (3, profile("india"), None), (4, "{", day(1)), (4, None, None)]
    records = spark.createDataFrame(rows, "customer_id bigint, profile string, updated timestamp")
    assert {tuple(r) for r in customers.profile_country_codes(records).collect()} == {(1, "IT"), (2, "BR"), (3, "IN"), (4, None)}
