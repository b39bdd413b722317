import random

import pandas as pd

from strata.operators.running import running_aggregate


def test_running_sum_and_max_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 == 0 else rnd.randint(2, 40)  # key 1 holds a third of the rows
        key = None if key == 40 else key
        rows.append((key, rnd.randint(0, 500), i, None if i % 17 == 0 else rnd.randint(-5, 50)))
    df = spark.createDataFrame(rows, "k int, t int, id int, v int")
    out = running_aggregate(df, ["k"], ["t", "id"], "v", "s", "sum", partitions=6)
    out = running_aggregate(out, ["k"], ["t", "id"], "v", "m", "max", partitions=6)
    got = {r.id: (r.s, r.m) for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "id", "v"]).sort_values(["k", "t", "id"])
    expected = {}
    for _, g in pdf.groupby("k", dropna=False):
        s = m = None
        for _, r in g.iterrows():
            if not pd.isna(r.v):
                s = int(r.v) if s is None else s + int(r.v)
                m = int(r.v) if m is None else max(m, int(r.v))
            expected[int(r.id)] = (s, m)
    assert got == expected


def test_running_count_is_position_within_key(spark):
    from strata.operators.running import running_count
    df = spark.createDataFrame([(1, 5, "a"), (1, 3, "b"), (2, 1, "c"), (1, 9, "d"), (None, 2, "e")],
                               "k int, t int, id string")
    got = {r.id: r.pos for r in running_count(df, ["k"], ["t", "id"], "pos", 3).collect()}
    assert got == {"b": 1, "a": 2, "d": 3, "c": 1, "e": 1}
