"""Properties over generated inputs: batching independence of states, bucketed numbering = plain windows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import rollup
from tidemark.operators.numbering import number_rows, previous_row

EVENTS = "user_id BIGINT, event_type STRING, points_spent BIGINT, event_time TIMESTAMP, inserted_at TIMESTAMP"
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

event = st.tuples(st.integers(1, 6), st.sampled_from(["a", "b", "A"]), st.integers(0, 4_294_967_295),
                  st.integers(0, 5 * 86_400 - 1), st.integers(0, 3))


@SLOW
@given(rows=st.lists(event, min_size=1, max_size=40))
def test_states_merge_to_the_direct_aggregate_for_any_batching(spark, rows):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [(u, t, p, t0 + dt.timedelta(seconds=s), t0 + dt.timedelta(days=b)) for u, t, p, s, b in rows]
    events = spark.createDataFrame(data, EVENTS)
    by_batch = rollup.rollup_states(events, extra_keys=[F.col("inserted_at").alias("batch")])
    merged = rollup.finalize_states(rollup.compact_states(by_batch)).collect()
    direct = rollup.daily_metrics_exact(events).collect()
    assert [tuple(r) for r in merged] == [tuple(r) for r in direct]


@SLOW
@given(keys=st.lists(st.sampled_from(["hot", "hot", "hot", "x", "y"]), min_size=1, max_size=60),
       width=st.integers(1, 7), gaps=st.lists(st.integers(1, 5), min_size=60, max_size=60))
def test_bucketed_numbering_and_lag_equal_plain_windows(spark, keys, width, gaps):
    seqs, s = [], 0
    for g in gaps[: len(keys)]:
        s += g
        seqs.append(s)
    df = spark.createDataFrame(list(zip(keys, seqs)), "k STRING, s BIGINT")
    w = Window.partitionBy("k").orderBy("s")
    plain = {(r.k, r.s): (r.rn, r.p) for r in df.select(
        "k", "s", F.row_number().over(w).alias("rn"), F.lag("s").over(w).alias("p")).collect()}
    bounds = [float(i) for i in range(0, 300, width)]
    got_rn = {(r.k, r.s): r.rn for r in number_rows(df, ["k"], ["s"], bounds, name="rn").collect()}
    got_p = {(r.k, r.s): (r.prev.s if r.prev else None) for r in previous_row(df, ["k"], "s", ["s"], bounds).collect()}
    assert got_rn == {k: v[0] for k, v in plain.items()}
    assert got_p == {k: v[1] for k, v in plain.items()}
