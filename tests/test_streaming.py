"""Streaming jobs over landing folders that the tests fill file by file."""

import datetime as dt
import os
import shutil
import time
from collections import defaultdict

import pytest
from strata.streaming import jobs as streams

ORDER_DDL = ("order_id bigint, order_timestamp bigint, customer_id bigint, quantity bigint, total bigint, "
             "books array<struct<book_id:string,quantity:bigint,subtotal:bigint>>")


class Landing:
    """Writes one Parquet file per call into a folder, with increasing file times."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.n = spark, folder, 0
        os.makedirs(folder, exist_ok=True)
        self.base = int(time.time()) - 86400

    def land(self, rows, ddl, fmt="parquet"):
        staging = f"{self.folder}_staging_{self.n}"
        writer = self.spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite")
        getattr(writer, fmt)(staging)
        [part] = [p for p in os.listdir(staging) if p.startswith("part-")]
        target = os.path.join(self.folder, f"{self.n:05d}.{fmt}")
        os.replace(os.path.join(staging, part), target)
        os.utime(target, (self.base + self.n, self.base + self.n))
        self.n += 1


@pytest.fixture()
def db(spark, tmp_path):
    import uuid
    name = f"s_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/db'")
    return name


def hourly_brute_force(files):
    """Per file in order: drop rows whose hour closed at or before the watermark, then advance it."""
    watermark, max_seen = None, None
    hours = defaultdict(lambda: [0, None])
    for rows in files:
        times = [r[1] for r in rows if r[1] is not None]
        for r in rows:
            if r[1] is None:
                continue
            start = r[1] // 3600 * 3600
            if watermark is not None and start + 3600 <= watermark:
                continue
            hours[start][0] += 1
            if r[4] is not None:
                hours[start][1] = (hours[start][1] or 0) + r[4]
        if times:
            max_seen = max(times) if max_seen is None else max(max_seen, max(times))
            watermark = max_seen - 2 * 86400 if watermark is None else max(watermark, max_seen - 2 * 86400)
    return {k: tuple(v) for k, v in hours.items()}


def test_hourly_revenue_watermark(spark, scratch, db):
    day = 86400
    t0 = 1_700_000_000
    files = [
        [(1, t0, 1, 1, 10, []), (2, t0 + 3600, 1, 1, 20, []), (3, None, 1, 1, 5, [])],
        [(4, t0 + 5 * day, 2, 1, 30, []), (5, t0, 2, 1, 40, [])],
        [(6, t0 + 1, 3, 1, 50, []), (7, t0 + 4 * day, 3, 1, None, []), (8, t0 + 3 * day + 7200, 3, 1, 60, [])],
        [(9, t0 + 2 * day, 4, 1, 70, []), (9, t0 + 2 * day, 4, 1, 70, [])],
    ]
    landing = Landing(spark, f"{scratch}/orders")
    for rows in files:
        landing.land(rows, ORDER_DDL)
    out = streams.stream_hourly_revenue(spark, f"{scratch}/orders", f"{db}.hourly", f"{scratch}/cp",
                                        finished_table=f"{db}.hourly_finished")
    got = {int(r.window_start.timestamp()): (r.orders, r.revenue) for r in out.collect()}
    assert got == hourly_brute_force(files)
    finished = [r for r in spark.table(f"{db}.hourly_finished").collect()]
    latest = max(k for k in got)
    assert len({r.window_start for r in finished}) == len(finished) > 0
    for r in finished:
        start = int(r.window_start.timestamp())
        assert got[start] == (r.orders, r.revenue) and start + 3600 <= latest - 2 * 86400
    # A restart with a later file appends the newly closed hours only.
    more = [(10, t0 + 9 * day, 5, 1, 80, []), (11, t0 + 1, 5, 1, 90, [])]
    landing.land(more, ORDER_DDL)
    out = streams.stream_hourly_revenue(spark, f"{scratch}/orders", f"{db}.hourly", f"{scratch}/cp",
                                        finished_table=f"{db}.hourly_finished")
    got = {int(r.window_start.timestamp()): (r.orders, r.revenue) for r in out.collect()}
    assert got == hourly_brute_force(files + [more])
    again = spark.table(f"{db}.hourly_finished").collect()
    assert len({r.window_start for r in again}) == len(again) > len(finished)
    assert all(got[int(r.window_start.timestamp())] == (r.orders, r.revenue) for r in again)


def test_first_arrival_and_daily_units(spark, scratch, db):
    b = [("B1", 2, 10), (None, 1, 5)]
    files = [
        [(1, 86400, 1, 3, 15, b), (1, 86400, 1, 3, 15, b), (2, 2 * 86400, 2, 1, 4, [("B2", 1, 4)])],
        [(1, 86400 * 5, 1, 9, 99, [("B9", 9, 99)]), (3, None, 1, 1, 1, [("B1", 1, 1)])],
    ]
    landing = Landing(spark, f"{scratch}/orders")
    for rows in files:
        landing.land(rows, ORDER_DDL)
    firsts = streams.stream_orders_first_arrival(spark, f"{scratch}/orders", f"{db}.firsts", f"{scratch}/cp1")
    assert sorted((r.order_id, r.total) for r in firsts.collect()) == [(1, 15), (2, 4), (3, 1)]
    units = streams.stream_daily_book_units(spark, f"{scratch}/orders", f"{db}.units", f"{scratch}/cp2")
    got = {(str(r.order_date), r.book_id): (r.units, r.lines) for r in units.collect()}
    assert got == {("1970-01-02", "B1"): (2, 1), ("1970-01-02", None): (1, 1), ("1970-01-03", "B2"): (1, 1)}
    # A rerun with no new files changes nothing; the state remembers order 1.
    landing.land([(1, 86400, 1, 3, 15, b), (4, 86400, 4, 1, 1, [("B1", 1, 1)])], ORDER_DDL)
    units = streams.stream_daily_book_units(spark, f"{scratch}/orders", f"{db}.units", f"{scratch}/cp2")
    got = {(str(r.order_date), r.book_id): (r.units, r.lines) for r in units.collect()}
    assert got[("1970-01-02", "B1")] == (3, 2)


def test_customer_upsert_stream(spark, scratch, db):
    ddl = "customer_id bigint, email string, profile string, updated timestamp, source_file string"
    landing = Landing(spark, f"{scratch}/customers")

    def d(day):
        return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)

    landing.land([(1, "a", None, d(2), "f1"), (2, "b", None, None, "f1")], ddl, fmt="json")
    landing.land([(1, "old", None, d(1), "f2"), (2, "b2", None, None, "f2"), (3, "c", None, d(3), "f2")], ddl, fmt="json")
    out = streams.stream_customer_upsert(spark, f"{scratch}/customers", f"{db}.current", f"{scratch}/cp")
    got = {r.customer_id: (r.email, r.source_file) for r in out.collect()}
    # Neither record of customer 2 is dated, so either may stand.
    assert got.pop(2) in {("b", "f1"), ("b2", "f2")}
    assert got == {1: ("a", "f1"), 3: ("c", "f2")}
    stored = sorted(map(tuple, out.collect()), key=repr)
    landing.land([(1, "old", None, d(1), "f2"), (2, "b2", None, None, "f2"), (3, "c", None, d(3), "f2")], ddl, fmt="json")
    again = streams.stream_customer_upsert(spark, f"{scratch}/customers", f"{db}.current", f"{scratch}/cp")
    assert sorted(map(tuple, again.collect()), key=repr) == stored


@pytest.mark.parametrize("customers_first", [True, False])
def test_orders_wait_for_their_customer(spark, scratch, db, customers_first):
    """The same orders are released whatever arrives first, with a restart after every file."""
    b = [("B1", 1, 5)]
    waiting, corrected = (1, 86400, 7, 1, 5, b), (1, 86400, 7, 2, 12, b)
    deliveries = [[waiting, waiting, (2, None, 8, None, None, None)], [waiting, corrected, (3, 1, None, 1, 1, []), (4, 1, 9, 1, 1, [])]]
    people = [[(7,), (7,)], [(8,), (7,)]]
    orders, customers = Landing(spark, f"{scratch}/orders"), Landing(spark, f"{scratch}/customers")
    steps = [(customers, rows, "customer_id bigint", "json") for rows in people], [(orders, rows, ORDER_DDL, "parquet") for rows in deliveries]
    first, last = steps if customers_first else steps[::-1]
    for landing, rows, ddl, fmt in [first[0], last[0], last[1], first[1]]:
        landing.land(rows, ddl, fmt)
        out = streams.stream_orders_await_customer(
            spark, f"{scratch}/orders", f"{scratch}/customers", f"{db}.released", f"{scratch}/cp", parts=2, state_partitions=2)
    got = sorted((r.order_id, r.quantity, r.total, r.books and len(r.books)) for r in out.collect())
    assert got == [(1, 1, 5, 1), (1, 2, 12, 1), (2, None, None, None)]


def test_state_is_stored_as_changes_and_older_snapshots_stay_readable(spark, scratch, db, monkeypatch):
    landing = Landing(spark, f"{scratch}/orders")
    args = (spark, landing.folder, f"{db}.firsts", f"{scratch}/cp")
    landing.land([(1, 0, 1, 1, 5, []), (2, 0, 1, 1, 5, [])], ORDER_DDL)
    with monkeypatch.context() as earlier:
        earlier.setattr(streams, "ROCKSDB_SETTINGS", {})
        streams.stream_orders_first_arrival(*args, state_partitions=2)
    landing.land([(2, 0, 1, 1, 7, []), (3, 0, 1, 1, 7, [])], ORDER_DDL)
    rows = streams.stream_orders_first_arrival(*args, state_partitions=2).collect()
    assert sorted((r.order_id, r.total) for r in rows) == [(1, 5), (2, 5), (3, 7)]
    stored = [f for _, _, files in os.walk(f"{scratch}/cp/state") for f in files]
    assert "2.changelog" in stored
