"""Test running aggregates, as-of joins and trailing windows against pure Python references."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from cutline.operators.asof import (
    AsOfSource,
    asof_join,
    get_latest_rows,
    add_next_event_time,
)
from cutline.operators.ranking import roc_auc, values_at_ranks
from cutline.operators.running import (
    RunningAggregate,
    compute_running_aggregates,
    add_row_number,
)
from cutline.operators.slices import MIN_SLICE_ROWS_SETTING, Slices
from cutline.operators.trailing import (
    TrailingDistinct,
    TrailingSum,
    trailing_aggregates,
)
from tests.builders import INFINITY, day, frame
from tests.compare import get_physical_plan, collect_sorted_tuples

keys = st.sampled_from([1, 1, 1, 2, None])
times = st.builds(day, st.integers(-20, 20), st.integers(-1, 1))
requests = st.lists(st.tuples(keys, st.none() | times), min_size=25, max_size=60)
events = st.lists(
    st.tuples(keys, times, st.none() | st.integers(-5, 5)), min_size=25, max_size=60
)


def make_request_df(spark, request_rows):
    rows = [(request_id, *request) for request_id, request in enumerate(request_rows)]
    return frame(spark, "id long, key long, time timestamp_ntz", rows)


def make_event_df(spark, event_rows):
    return frame(spark, "key long, happened timestamp_ntz, value long", event_rows)


@pytest.mark.usefixtures("either_slicing")
def test_all_running_aggregate_types_match_reference(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            n,
            n // 37,
            rng.choice([None, n % 11]),
        )
        for n in range(400)
    ]
    aggregates = {
        f"{kind}_{following}_{within}": RunningAggregate(kind, following, within)
        for kind in ("sum", "min", "max")
        for following in (False, True)
        for within in (None, "block")
    }
    df = frame(spark, "key string, place long, block long, value long", rows)
    df = df.withColumns({name: col("value") for name in aggregates})

    def compute_expected(row, aggregate):
        values = [
            value
            for key, position, block, value in rows
            if key == row[0]
            and value is not None
            and (position > row[1] if aggregate.following else position < row[1])
            and (not aggregate.within or block == row[2])
        ]
        return (
            {"sum": sum, "min": min, "max": max}[aggregate.kind](values)
            if values
            else None
        )

    result = compute_running_aggregates(
        df, Slices.plan(df, ["key"], ["place"]), aggregates
    )
    assert collect_sorted_tuples(result, "place", *aggregates) == [
        (
            row[1],
            *(compute_expected(row, aggregate) for aggregate in aggregates.values()),
        )
        for row in rows
    ]


def test_only_hot_keys_are_split_and_slices_are_balanced(spark):
    df = spark.range(600_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 5000)
    )
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "20000")
    try:
        slices = Slices.plan(df, ["key"], ["id"])
    finally:
        spark.conf.unset(MIN_SLICE_ROWS_SETTING)
    assert collect_sorted_tuples(slices.borders.groups, "key") == [(None,)]
    max_slice_rows = (
        slices.assign(df)
        .groupBy("key", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < 40_000
    numbered_df = add_row_number(df, slices, "position").where(isnull("key"))
    assert numbered_df.where(col("position") != col("id") / 3 + 1).isEmpty()


@pytest.mark.usefixtures("tiny_slices")
def test_row_numbering_scales_to_thousands_of_slices(spark):
    df = spark.range(40_000).withColumn("key", (col("id") < 0).cast("int"))
    spark.conf.set("spark.sql.shuffle.partitions", "4000")
    try:
        slices = Slices.plan(df, ["key"], ["id"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    numbered_df = add_row_number(df, slices, "position")
    assert (
        slices.borders.most > 10_000
        and "json" not in get_physical_plan(numbered_df).lower()
    )
    assert numbered_df.where("position != id + 1").isEmpty()


def test_small_input_is_not_sliced(spark):
    df = spark.range(100).withColumn("key", lit(1))
    assert Slices.plan(df, ["key"], ["id"]).borders is None


@pytest.mark.usefixtures("either_slicing")
@given(requests, events)
def test_backward_and_forward_asof_joins(spark, request_rows, event_rows):
    events_df = make_event_df(spark, event_rows)
    sources = {"last": AsOfSource(events_df, "happened", ["happened"])}
    joined_df = asof_join(
        make_request_df(spark, request_rows), sources, ["key"], "time"
    )
    joined_df = add_next_event_time(
        joined_df, events_df, ["key"], "time", "happened", "next"
    )

    def compute_expected(key, time):
        event_times = [
            t for k, t, _ in event_rows if k == key and None not in (key, time)
        ]
        before = [t for t in event_times if t <= time]
        after = [t for t in event_times if t >= time]
        return max(before, default=None), min(after, default=None)

    assert collect_sorted_tuples(joined_df, "id", "last.happened", "next") == [
        (request_id, *compute_expected(*request))
        for request_id, request in enumerate(request_rows)
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_asof_join_with_most_rows_at_same_timestamp(spark):
    events_df = make_event_df(
        spark, [(1, day(5), 7)] * 200 + [(1, day(1), 3), (1, day(9), 4)]
    )
    request_rows = [(1, day(5))] * 200 + [(1, day(5, -1))] * 50
    sources = {"last": AsOfSource(events_df, "happened", ["happened"], ["value"])}
    joined_df = asof_join(
        make_request_df(spark, request_rows), sources, ["key"], "time"
    )
    assert collect_sorted_tuples(joined_df.groupBy("last.value").count()) == [
        (3, 50),
        (7, 200),
    ]


@pytest.mark.usefixtures("either_slicing")
@given(requests, events)
def test_trailing_sums_and_distinct_counts(spark, request_rows, event_rows):
    measures = {
        "week": TrailingSum("value", 7),
        "day": TrailingSum("value", 1),
        "kinds": TrailingDistinct("value", 7),
    }
    input_dfs = make_request_df(spark, request_rows), make_event_df(spark, event_rows)
    result = trailing_aggregates(*input_dfs, ["key"], "time", "happened", measures)

    def get_window_values(key, time, days):
        if None in (key, time):
            return []
        start = time - (day(days) - day(0))
        return [
            v
            for k, t, v in event_rows
            if k == key and start <= t < time and v is not None
        ]

    assert collect_sorted_tuples(result, "id", *measures) == [
        (
            request_id,
            sum(get_window_values(*row, 7)),
            sum(get_window_values(*row, 1)),
            len(set(get_window_values(*row, 7))),
        )
        for request_id, row in enumerate(request_rows)
    ]


@pytest.mark.usefixtures("either_slicing")
def test_extreme_values_do_not_affect_later_windows(spark):
    event_rows = [
        (1, day(0), 1e300),
        (1, day(1), INFINITY),
        (1, day(2), 0.01),
        (1, day(3), 0.02),
    ]
    events_df = frame(
        spark, "key long, happened timestamp_ntz, amount double", event_rows
    )
    requests_df = make_request_df(spark, [(1, day(n)) for n in (1, 8, 9, 10, 11)])
    measures = {"spend": TrailingSum("amount", 7)}
    result = trailing_aggregates(
        requests_df, events_df, ["key"], "time", "happened", measures
    )
    assert [spend for _, spend in collect_sorted_tuples(result, "id", "spend")] == [
        1e300,
        INFINITY,
        0.03,
        0.02,
        0,
    ]


@pytest.mark.parametrize("rank_by", [["b"], ["a", "b"]])
def test_get_latest_rows_preserves_nulls(spark, rank_by):
    rows = [(1, 1, 1, 5.0), (1, 1, 2, None), (1, 1, 2, None), (2, 0, 0, 1.0)]
    df = frame(spark, "key long, a long, b long, value double", rows)
    assert collect_sorted_tuples(get_latest_rows(df, ["key"], rank_by)) == [
        (1, 1, 2, None),
        (2, 0, 0, 1.0),
    ]


@pytest.mark.usefixtures("either_slicing")
def test_auc_and_order_statistics_match_brute_force(spark):
    rng = random.Random(5)
    rows = [
        ("g", rng.choice([0.5, rng.random()]), rng.randrange(2)) for _ in range(300)
    ]
    df = frame(spark, "name string, score double, label long", rows)
    pair_scores = [
        (p > n) + (p == n) / 2 for _, p, a in rows if a for _, n, b in rows if not b
    ]
    auc = roc_auc(df, ["name"], "score", "label").first().roc_auc
    assert math.isclose(auc, sum(pair_scores) / len(pair_scores))

    sorted_scores = sorted(score for _, score, _ in rows)
    result = values_at_ranks(
        df, ["name"], "score", lambda n: [lit(1), n / 2, n - 7], "values"
    )
    assert result.first()["values"] == [
        sorted_scores[0],
        sorted_scores[149],
        sorted_scores[292],
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_small_request_df_shuffles_only_requested_entities(spark):
    events_df = make_event_df(spark, [(i % 50, day(i), i) for i in range(500)])
    sources = {"last": AsOfSource(events_df, "happened", ["happened"], ["value"])}
    requests_df = make_request_df(
        spark, [(3, day(200)), (None, day(200)), (99, day(200))]
    )
    joined_df = asof_join(requests_df, sources, ["key"], "time")
    assert "LeftSemi" in get_physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df, "id", "last.value") == [
        (0, 153),
        (1, None),
        (2, None),
    ]
