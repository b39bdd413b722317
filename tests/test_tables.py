import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata.operators.tables import (
    add_changes,
    create_keyed_table,
    insert_overwrite,
    key_bucket,
    read_keyed_table,
    replace_table,
    rewrite_in_place,
    save_table,
    settle_changes,
    table_buckets,
    upsert,
)


@pytest.fixture()
def db(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/db'")
    return name


def test_save_modes(spark, db):
    a = spark.range(3)
    b = spark.range(10, 15)
    name = f"{db}.m"
    save_table(a, name, "overwrite")
    save_table(b, name, "append")
    save_table(a, name, "ignore")
    with pytest.raises(AnalysisException):
        save_table(b, name, "error")
    assert spark.table(name).count() == 8
    save_table(b, name, "overwrite")
    assert spark.table(name).count() == 5
    with pytest.raises(ValueError):
        save_table(a, name, "sometimes")


def test_replace_changes_schema_and_partitions(spark, db):
    name = f"{db}.r"
    replace_table(spark.range(3), name)
    replace_table(spark.range(4).withColumn("p", F.col("id") % 2), name, partition_by="p")
    assert spark.table(name).columns == ["id", "p"] and spark.table(name).count() == 4


def test_insert_overwrite_keeps_schema_by_position(spark, db):
    name = f"{db}.i"
    spark.createDataFrame([(1, "a")], "k bigint, v string").write.saveAsTable(name)
    insert_overwrite(spark.createDataFrame([(7, "x"), (8, "y")], "other int, name string"), name)
    out = spark.table(name)
    assert out.columns == ["k", "v"] and out.schema["k"].dataType.simpleString() == "bigint"
    assert sorted(tuple(r) for r in out.collect()) == [(7, "x"), (8, "y")]


def test_rewrite_in_place(spark, db):
    name = f"{db}.w"
    replace_table(spark.range(5), name)
    out = rewrite_in_place(spark, name, lambda df: df.withColumn("id", F.col("id") * 10))
    assert sorted(r.id for r in out.collect()) == [0, 10, 20, 30, 40]
    assert [t.name for t in spark.catalog.listTables(db) if not t.isTemporary] == ["w"]


def test_upsert_rules_and_replay(spark, db):
    name = f"{db}.u"
    schema = "k string, updated int, v string"
    create_keyed_table(spark, name, spark.createDataFrame([], schema).schema)

    def replaces(new, old):
        return old("updated").isNull() | F.coalesce(new("updated") > old("updated"), F.lit(False))

    order = [F.col("updated").desc_nulls_last()]

    def apply(rows):
        upsert(spark, name, spark.createDataFrame(rows, schema), ["k"], replaces, order, key_bucket(["k"], 4))
        return {r.k: (r.updated, r.v) for r in read_keyed_table(spark, name).collect()}

    first = [("a", 1, "a1"), ("a", 3, "a3"), ("b", None, "b0"), (None, 5, "n5")]
    assert apply(first) == {"a": (3, "a3"), "b": (None, "b0"), None: (5, "n5")}
    assert apply([("a", 2, "a2"), ("b", 1, "b1"), ("c", 1, "c1"), (None, 6, "n6")]) == {
        "a": (3, "a3"), "b": (1, "b1"), "c": (1, "c1"), None: (6, "n6")}
    before = apply([])
    assert apply([("b", 1, "b1"), ("c", 1, "c1")]) == before


def test_bucket_count_stays_with_the_table(spark, db):
    name = f"{db}.b"
    create_keyed_table(spark, name, spark.createDataFrame([], "k bigint, v int").schema, buckets=3)
    for landed in range(2):
        batch = spark.createDataFrame([(k, landed) for k in range(50)], "k bigint, v int")
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(5 + landed))
        try:
            upsert(spark, name, batch, ["k"], lambda new, old: new("v") > old("v"), None, key_bucket(["k"], table_buckets(spark, name)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert sorted(tuple(r) for r in read_keyed_table(spark, name).collect()) == [(k, 1) for k in range(50)]


def test_upsert_writes_few_files(spark, db):
    name = f"{db}.f"
    create_keyed_table(spark, name, spark.createDataFrame([], "k bigint").schema, buckets=4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        upsert(spark, name, spark.range(1000).withColumnRenamed("id", "k"), ["k"], lambda new, old: old("k").isNull(), None, key_bucket(["k"], 4))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spark.table(name).inputFiles()) == 4


def test_applying_a_file_again_changes_nothing(spark, db):
    from strata.plans.table_jobs import customer_order, customer_replaces, order_order, order_replaces

    def run(table, schema, key, replaces, order, files):
        name = f"{db}.{table}"
        create_keyed_table(spark, name, spark.createDataFrame([], schema).schema, buckets=2)
        states = []
        for rows in files:
            upsert(spark, name, spark.createDataFrame(rows, schema), [key], replaces, order, key_bucket([key], 2))
            states.append(sorted(map(tuple, read_keyed_table(spark, name).collect())))
        return states

    a, b = [(1, None, "a"), (2, 5, "a")], [(1, None, "b"), (2, 6, "b")]
    _, second, third = run("c", "customer_id bigint, updated int, v string", "customer_id", customer_replaces, customer_order(), [a, b, a])
    assert second == third == [(1, None, "a"), (2, 6, "b")]
    a, b = [(1, 7, "file-a", 1)], [(1, 7, "file-b", 2)]
    _, second, third = run("o", "order_id bigint, landed_at int, landing_file string, v int", "order_id", order_replaces, order_order(), [a, b, a])
    assert second == third == [(1, 7, "file-b", 2)]


def test_small_batches_leave_the_buckets_alone(spark, db):
    name, order = f"{db}.c", [F.col("at").desc_nulls_last()]
    create_keyed_table(spark, name, spark.createDataFrame([], "k bigint, at int, v string").schema, buckets=3)

    def add(number, rows):
        add_changes(spark, name, spark.createDataFrame(rows, "k bigint, at int, v string"), number, ["k"], order)
        return {f for f in spark.table(name).inputFiles() if "_part=-" not in f}

    def noted():
        """Rows in added batches and in buckets, which are kept so that no batch counts the table again."""
        return spark.sql(f"SHOW TBLPROPERTIES {name} ('strata.rows')").first()["value"]

    buckets = add(0, [(k, 1, "a") for k in range(50)] + [(None, None, "a")])
    assert len(buckets) == 3 and noted() == "0,51"
    for _ in range(2):
        assert add(1, [(k, k % 3, "b") for k in range(20)] + [(None, 4, "b"), (50, None, "b")]) == buckets
    assert spark.table(name).count() == 51 + 22
    want = {k: (2, "b") if k % 3 == 2 and k < 20 else (1, "b") if k % 3 == 1 and k < 20 else (1, "a") for k in range(50)} | {None: (4, "b"), 50: (None, "b")}
    for number in (None, 0):
        if number is not None:
            add(number, [(3, 1, "a"), (4, 0, "c")])
        settle_changes(spark, name, ["k"], order)
        assert {r.k: (r.at, r.v) for r in read_keyed_table(spark, name).collect()} == want
        assert spark.table(name).count() == 52 and spark.table(name).where("_part < 0").count() == 0 and noted() == "0,52"
