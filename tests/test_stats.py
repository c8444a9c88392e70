"""Per-sender measures, state merging and its laws."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from txnflow.functions import moments
from txnflow.operators import stats, transactions

SCHEMA = "account_sender_name string, amount double, batch_id bigint"

FIRST = [("acme", 10.0), ("acme", 20.0), ("bolt", 5.0), ("cove", None), (None, 7.0), ("dune", -4.0)]
SECOND = [("acme", 30.0), ("acme", None), ("cove", None), (None, 9.0), ("dune", 4.0), ("Acme", 1.5), ("Acme", 1.5)]

GOLDEN = {
    "acme": (20.0, 10.0, 60.0, 3),
    "Acme": (1.5, 0.0, 3.0, 2),
    "bolt": (5.0, None, 5.0, 1),
    "cove": (None, None, None, 0),
    "dune": (0.0, 5.656854249492381, 0.0, 2),
    None: (8.0, 1.4142135623730951, 16.0, 2),
}


def rows_df(spark, first=FIRST, second=SECOND):
    data = [(s, a, 1) for s, a in first] + [(s, a, 2) for s, a in second]
    return spark.createDataFrame(data, SCHEMA)


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def as_dict(df):
    return {r.account_sender_name: (r.mean_amount, r.std_amount, r.sum_amount, r.count_amount) for r in df.collect()}


def assert_same(got, expected):
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert g[3] == e[3], k
        assert all(close(x, y) for x, y in zip(g[:3], e[:3])), (k, g, e)


def test_golden_one_pass(spark):
    assert_same(as_dict(stats.sender_stats(rows_df(spark))), GOLDEN)


def test_golden_merged(spark):
    states = stats.sender_states(rows_df(spark), ["batch_id"])
    assert_same(as_dict(stats.merge_stats(states.drop("batch_id"))), GOLDEN)


def test_nan_propagates_and_counts(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("a", float("nan"), 2)], SCHEMA)
    one = as_dict(stats.sender_stats(df))["a"]
    merged = as_dict(stats.merge_stats(stats.sender_states(df, ["batch_id"]).drop("batch_id")))["a"]
    for got in (one, merged):
        assert math.isnan(got[0]) and math.isnan(got[1]) and math.isnan(got[2]) and got[3] == 2


def test_precision_of_merge(spark):
    df = spark.createDataFrame([("a", 1e9 + 1, 1), ("a", 1e9 + 2, 2), ("a", 1e9 + 3, 3)], SCHEMA)
    merged = as_dict(stats.merge_stats(stats.sender_states(df, ["batch_id"]).drop("batch_id")))["a"]
    assert merged[1] == 1.0


def test_running_state_is_the_sequential_merge(spark):
    states = stats.sender_states(rows_df(spark), ["batch_id"])
    running = {(r.batch_id, r.account_sender_name): r for r in stats.stats_state_by_batch(states).collect()}
    last = running[(2, "acme")]
    assert last.n == 3 and close(last.total, 60.0) and close(last.m2, 200.0)
    assert running[(1, "acme")].n == 2 and close(running[(1, "acme")].m2, 50.0)
    assert (2, "bolt") not in running
    assert running[(2, "cove")].n == 0 and running[(2, "cove")].total is None


def test_published_result_round_trip(spark):
    result = stats.sender_stats(rows_df(spark))
    state = stats.published_result_to_state(result)
    empty = spark.createDataFrame([], "account_sender_name string, n bigint, total double, m2 double")
    assert_same(as_dict(stats.merge_stats(state)), GOLDEN)
    assert_same(as_dict(stats.merge_with_published(result, empty)), GOLDEN)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", "c", None]),
            st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)),
            st.integers(min_value=1, max_value=4),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_any_split_merges_to_one_pass(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    one = as_dict(stats.sender_stats(df))
    states = stats.sender_states(df, ["batch_id"]).drop("batch_id")
    merged = as_dict(stats.merge_stats(states.orderBy(random.random() < 0.5 and "n" or "total")))
    assert set(one) == set(merged)
    for k in one:
        assert one[k][3] == merged[k][3]
        assert all(close(x, y, 1e-6) for x, y in zip(one[k][:3], merged[k][:3])), (k, one[k], merged[k])


def test_measures_from_state_edges(spark):
    df = spark.createDataFrame([("a", 0, None, 0.0), ("b", 1, 5.0, 0.0)], "account_sender_name string, n bigint, total double, m2 double")
    got = as_dict(moments.to_measures(df, ["account_sender_name"]))
    assert got["a"] == (None, None, None, 0)
    assert got["b"] == (5.0, None, 5.0, 1)


def test_published_row_without_a_sum_still_spreads(spark):
    published = spark.createDataFrame(
        [("a", 10.0, 2.0, None, 3), ("b", None, None, None, 0), ("c", 1.0, None, 1.0, 1)],
        "account_sender_name string, mean_amount double, std_amount double, sum_amount double, count_amount bigint")
    new = spark.createDataFrame([("a", 1, 20.0, 0.0), ("b", 1, 5.0, 0.0)], "account_sender_name string, n bigint, total double, m2 double")
    got = as_dict(stats.merge_with_published(published, new))
    # 2^2 * (3 - 1) + 0 + 3 * 1 * (10 - 20)^2 / 4 = 83, over 4 - 1.
    assert close(got["a"][1], (83 / 3) ** 0.5) and got["a"][2:] == (20.0, 4)
    assert got["b"] == (5.0, None, 5.0, 1) and got["c"] == (1.0, None, 1.0, 1)


def test_account_flows(spark):
    rows = spark.createDataFrame(
        [("a", "b", 5.0, "EUR"), ("a", "a", -2.0, "EUR"), (None, "b", 1.0, None), ("b", "a", None, "EUR"), ("c", "a", float("nan"), "EUR")],
        "account_sender_name string, account_receiver_name string, amount double, currency string")
    got = {(r.account, r.currency): tuple(r)[2:] for r in transactions.account_flows(rows).collect()}
    assert got == {("a", "EUR"): (2, 3.0, 1, -2.0), ("b", "EUR"): (0, 0.0, 1, 5.0), (None, None): (1, 1.0, 0, 0.0), ("b", None): (0, 0.0, 1, 1.0)}
