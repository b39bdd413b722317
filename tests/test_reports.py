"""Reports checked against brute-force computations and stated error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from strata.operators.orders import current_orders
from strata.plans import reports


def orders_frame(spark, rows):
    return spark.createDataFrame(rows, "order_id bigint, order_timestamp bigint, customer_id bigint, quantity bigint, "
                                       "total bigint, books array<struct<book_id:string,quantity:bigint,subtotal:bigint>>, "
                                       "landing_file string, landed_at timestamp")


def test_book_pairs_match_brute_force(spark, small):
    orders = spark.read.parquet(f"{small}/book_orders.parquet")
    got = [tuple(r) for r in reports.book_pair_counts(orders).collect()]
    counts = Counter()
    for r in current_orders(orders).collect():
        ids = sorted({b.book_id for b in (r.books or []) if b.book_id is not None})
        counts.update(combinations(ids, 2))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:100]
    assert got == [(i + 1, a, b, n) for i, ((a, b), n) in enumerate(ranked)]


def test_as_of_lookup_matches_brute_force(spark):
    orders = orders_frame(spark, [
        (1, 100, 7, 1, 1, [], "f1", None), (2, 250, 7, 1, 1, [], "f1", None), (3, 50, 7, 1, 1, [], "f1", None),
        (4, 300, None, 1, 1, [], "f1", None), (5, None, 7, 1, 1, [], "f1", None), (6, 300, 8, 1, 1, [], "f1", None),
    ]).withColumn("landed_at", F.lit("2024-01-01").cast("timestamp"))
    records = spark.createDataFrame([(7, 100), (7, 200), (7, None), (8, 400)], "customer_id bigint, t bigint") \
        .select("customer_id", F.timestamp_seconds("t").alias("updated"))
    got = {r.order_id: (r.customer_updated and int(r.customer_updated.timestamp()))
           for r in reports.orders_customer_as_of(orders, records).collect()}
    assert got == {1: 100, 2: 200, 3: None, 4: None, 5: None, 6: None}


def test_approximate_reports_stay_within_bounds(spark, medium):
    orders = spark.read.parquet(f"{medium}/book_orders.parquet")
    rows = orders.collect()
    exact = defaultdict(set)
    for r in rows:
        if r.order_timestamp is not None and r.customer_id is not None:
            exact[math.floor(r.order_timestamp / 86400)].add(r.customer_id)
    days = {r.order_date.toordinal(): r.buyers_est for r in reports.approx_daily_buyers(orders).collect()}
    epoch = 719163  # ordinal of 1970-01-01
    assert {d + epoch for d in exact} <= set(days)
    for d, buyers in exact.items():
        assert abs(days[d + epoch] - len(buyers)) <= 0.05 * len(buyers) + 1

    totals = sorted(r.total for r in current_orders(orders).collect() if r.total is not None)
    n = len(totals)
    for r in reports.approx_total_quantiles(orders).collect():
        rank = math.ceil(r.q * n)
        below = sum(1 for v in totals if v < r.value)
        at_most = sum(1 for v in totals if v <= r.value)
        assert r.n == n and below <= rank - 1 + 0.01 * n and at_most >= rank - 0.01 * n

    units = Counter()
    for r in rows:
        for b in r.books or []:
            units[b.book_id] += b.quantity or 0
    total = sum(units.values())
    heavy = {r.book_id: r.units_est for r in reports.approx_heavy_books(orders).collect()}
    assert {b for b, u in units.items() if u >= 0.01 * total} <= set(heavy)
    assert all(units[b] >= 0.005 * total and abs(u - units[b]) <= 0.001 * total for b, u in heavy.items())


def test_sample_is_reproducible_and_within_bounds(spark, medium):
    orders = spark.read.parquet(f"{medium}/book_orders.parquet")
    a = sorted(r.order_id for r in reports.sample_orders_by_month(orders).collect())
    b = sorted(r.order_id for r in reports.sample_orders_by_month(orders.repartition(3)).collect())
    assert a == b
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("order_timestamp") / 86400).cast("int")), "month")
    per_month = {r.m: r.n for r in current_orders(orders).filter("order_timestamp is not null")
                 .groupBy(month.alias("m")).agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = Counter(r.m for r in reports.sample_orders_by_month(orders).select(month.alias("m")).collect())
    for m, n in per_month.items():
        assert abs(kept.get(m, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_current_orders_on_odd_rows(spark, data_root):
    orders = spark.read.parquet(f"{data_root}/odd/book_orders.parquet")
    current = current_orders(orders)
    assert current.count() == orders.select("order_id").distinct().count()
    latest = {r.order_id: r.t for r in orders.groupBy("order_id").agg(F.max("landed_at").alias("t")).collect()}
    assert all(latest[r.order_id] == r.landed_at for r in current.select("order_id", "landed_at").collect())


def test_running_spend_on_odd_rows(spark, data_root):
    orders = spark.read.parquet(f"{data_root}/odd/book_orders.parquet")
    out = reports.customer_running_spend(orders).collect()
    by_customer = defaultdict(list)
    for r in out:
        by_customer[r.customer_id].append(r)
    totals = {r.order_id: r.total or 0 for r in current_orders(orders).select("order_id", "total").collect()}
    for rows in by_customer.values():
        rows.sort(key=lambda r: r.order_seq)
        assert [r.order_seq for r in rows] == list(range(1, len(rows) + 1))
        assert all((a.order_time, a.order_id) < (b.order_time, b.order_id) for a, b in zip(rows, rows[1:]))
        running = 0
        for r in rows:
            running += totals[r.order_id]
            assert r.running_spend == running


def test_customer_lifetime_value(spark, medium):
    orders = spark.read.parquet(f"{medium}/book_orders.parquet")
    records = spark.read.parquet(f"{medium}/customer_records.parquet")
    out = reports.customer_lifetime_value(orders, records).collect()
    stats = defaultdict(lambda: [0, 0, None, None])
    for r in current_orders(orders).filter("customer_id is not null").collect():
        s = stats[r.customer_id]
        s[0] += 1
        s[1] += r.total or 0
        if r.order_timestamp is not None:
            s[2] = r.order_timestamp if s[2] is None else min(s[2], r.order_timestamp)
            s[3] = r.order_timestamp if s[3] is None else max(s[3], r.order_timestamp)
    assert len(out) == len(stats)
    by_country = defaultdict(list)
    for r in out:
        s = stats[r.customer_id]
        assert (r.orders, r.spend) == (s[0], s[1])
        assert r.tenure_days == (None if s[2] is None else (s[3] - s[2]) // 86400)
        by_country[r.country_key].append(r)
    for rows in by_country.values():
        rows.sort(key=lambda r: r.country_rank)
        assert [r.country_rank for r in rows] == list(range(1, len(rows) + 1))
        assert [(-r.spend, r.customer_id) for r in rows] == sorted((-r.spend, r.customer_id) for r in rows)


def test_book_pairs_pruning_is_exact(spark):
    import random
    rnd = random.Random(11)
    rows = []
    for oid in range(400):
        n = rnd.randint(0, 6)
        books = [(f"B{min(int(rnd.expovariate(0.15)), 60):03d}", 1, 1) for _ in range(n)]
        rows.append((oid, 1, 1, n, n, books, "f", None))
    rows.append((999, 1, 1, 1, 1, [(f"R{i:03d}", 1, 1) for i in range(80)] + [("B000", 1, 1)], "f", None))
    orders = orders_frame(spark, rows).withColumn("landed_at", F.current_timestamp())
    counts = Counter()
    for r in rows:
        ids = sorted({b[0] for b in r[5]})
        counts.update(combinations(ids, 2))
    for k in (1, 5, 40):
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:k]
        expected = [(i + 1, a, b, n) for i, ((a, b), n) in enumerate(ranked)]
        assert [tuple(r) for r in reports.book_pair_counts(orders, k).collect()] == expected


def test_distinct_rows_per_file_counts_exactly(spark, data_root):
    from strata.operators.orders import distinct_rows_per_file
    orders = spark.read.parquet(f"{data_root}/odd/book_orders.parquet")
    got = {r.landing_file: r._distinct for r in distinct_rows_per_file(orders).collect()}
    expected = {r.landing_file: r.n for r in orders.distinct().groupBy("landing_file")
                .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == expected


def test_customer_churn_flags(spark, medium):
    orders = spark.read.parquet(f"{medium}/book_orders.parquet")
    records = spark.read.parquet(f"{medium}/customer_records.parquet")
    current = [r for r in current_orders(orders).collect()
               if r.customer_id is not None and r.order_timestamp is not None]
    latest = max(r.order_timestamp for r in current)
    last = defaultdict(int)
    for r in current:
        last[r.customer_id] = max(last[r.customer_id], r.order_timestamp)
    out = {r.customer_id: r for r in reports.customer_churn_flags(orders, records).collect()}
    assert set(out) == set(last)
    for cid, t in last.items():
        days = (latest - t) // 86400
        assert (out[cid].days_inactive, out[cid].churned) == (days, days > 180)
        assert int(out[cid].last_order.timestamp()) == t


def test_reports_do_not_depend_on_session_time_zone(spark, small):
    orders = spark.read.parquet(f"{small}/book_orders.parquet")

    def run():
        daily = sorted(tuple(r) for r in reports.daily_order_stats(orders).collect())
        cohorts = sorted(tuple(r) for r in reports.monthly_cohort_retention(orders).collect())
        return daily, cohorts

    in_utc = run()
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert run() == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
