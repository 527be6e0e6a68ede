"""Test features and labels against hand-computed expected values."""

import pytest
from pyspark.sql.functions import col

from cutline.features.customer import behavior_features, customer_features, rfm_features
from cutline.features.interactions import activity_scores
from cutline.features.labels import label_frame, purchase_labels
from cutline.functions.time import timestamp_ntz_lit
from cutline.operators.cleaning import clean_lines
from cutline.operators.cutoffs import RollingCutoffs
from cutline.queries.dataset import Dataset
from cutline.store.definitions import BEHAVIOR, RFM
from tests.builders import INFINITY, NAN, at, day, frame, line, log
from tests.compare import assert_same_rows, collect_sorted_tuples

FEATURES = (*RFM.feature_names, *BEHAVIOR.feature_names)
APRIL_CUTOFFS = RollingCutoffs(at("2023-04-01 08:00"), window_days=60)

EDGE_CASES = [
    line(
        1, "100", at("2022-12-01 09:00"), 1, 10.0
    ),  # Before the window: affects tenure only
    line(1, "101", at("2023-01-31 08:00"), 2, 5.0),  # Window start is inclusive
    line(1, "101", at("2023-01-31 08:00"), 1, 20.0, "B"),
    line(1, "101", at("2023-01-31 08:00"), 1, 20.0, "B"),  # Duplicate lines are counted
    line(
        1, "102", at("2023-02-02 07:00"), 4, 2.5
    ),  # A 47-hour gap truncates to one day
    line(
        1, "103", at("2023-03-31 23:00"), 1, 30.0, "D"
    ),  # Previous date, but recency is 0 days
    line(1, "C104", at("2023-03-01 10:00"), -2, 5.0),  # Affects return rate only
    line(
        1, "105", at("2023-04-01 08:00"), 1, 10.0
    ),  # At the cutoff: affects the label only
    line(2, "200", at("2023-03-01 08:00"), 3, 4.0),
    line(
        2, "C201", at("2023-04-10 08:00"), -3, 4.0
    ),  # A cancellation is not a positive label
    line(2, "202", at("2023-05-01 08:00"), 1, 4.0),  # Just outside the label horizon
    line(
        3, "C300", at("2023-03-05 08:00"), -1, 9.0
    ),  # Cancellations only: no output row
    line(
        4, "400", at("2023-04-05 08:00"), 1, 9.0
    ),  # First seen after the cutoff: no output row
    line(None, "500", at("2023-03-05 08:00"), 1, 9.0),
    line(
        6, "c600", at("2023-03-10 08:00"), -2, 3.0
    ),  # Lowercase "c" prefix counts as a purchase
    line(
        7, "700", at("2023-03-12 08:00")
    ),  # Order date comes from the first line, not the earliest
    line(7, "700", at("2023-03-10 08:00"), product="B"),
    line(7, "701", at("2023-03-20 08:00")),
    line(8, "800", at("2023-03-15 08:00"), 2, None, None),
    line(
        9, None, at("2023-03-15 08:00"), 1, 7.0
    ),  # Null invoice: a purchase, but not an order
]


def test_edge_cases(spark):
    lines_df = log(spark, EDGE_CASES)
    expected = [
        (1, 0, 3, 90.0, 120, 30.0, 3.0, 3, 0.25, 29.0),
        (2, 31, 1, 12.0, 31, 12.0, 3.0, 1, 0.0, 0.0),
        (6, 22, 1, -6.0, 22, -6.0, -2.0, 1, 0.0, 0.0),
        (7, 12, 2, 3.0, 22, 1.5, 1.5, 2, 0.0, 8.0),
        (8, 17, 1, 0.0, 17, 0.0, 2.0, 0, 0.0, 0.0),
        (9, 17, 0, 7.0, 17, None, None, None, None, None),
    ]
    assert (
        collect_sorted_tuples(
            customer_features(lines_df, APRIL_CUTOFFS), "customer_id", *FEATURES
        )
        == expected
    )
    rfm = collect_sorted_tuples(
        rfm_features(lines_df, APRIL_CUTOFFS), "customer_id", *RFM.feature_names
    )
    assert rfm == [row[:5] for row in expected]
    behavior = collect_sorted_tuples(
        behavior_features(lines_df, APRIL_CUTOFFS),
        "customer_id",
        *BEHAVIOR.feature_names,
    )
    assert behavior == [(row[0], *row[5:]) for row in expected[:-1]]
    labels = collect_sorted_tuples(
        purchase_labels(lines_df, APRIL_CUTOFFS), "customer_id", "purchased"
    )
    assert labels == [(1, 1), (2, 0), (6, 0), (7, 0), (8, 0), (9, 0)]


def test_order_date_falls_back_to_earliest_timestamp_without_line_id(spark):
    features_df = behavior_features(
        log(spark, EDGE_CASES).drop("line_id"), APRIL_CUTOFFS
    )
    assert features_df.where("customer_id = 7").first().avg_days_between_purchases == 10


def test_features_and_labels_for_round_robin_purchases(spark):
    daily_lines = [
        line(i % 10, f"INV{i}", day(i), i % 5 + 1, 10.0 + 5 * (i % 3), f"SKU{i % 5}")
        for i in range(181)
    ]
    lines_df = log(spark, daily_lines)
    cutoff = RollingCutoffs(at("2023-04-01"), window_days=60)
    assert collect_sorted_tuples(
        customer_features(lines_df, cutoff), "customer_id", *FEATURES
    ) == [
        (c, 10 - c, 6, 90 * (c % 5 + 1), 90 - c, 15 * (c % 5 + 1), c % 5 + 1, 1, 0, 10)
        for c in range(10)
    ]
    assert (
        collect_sorted_tuples(purchase_labels(lines_df, cutoff), "purchased")
        == [(1,)] * 10
    )


def test_features_ignore_lines_at_or_after_cutoff(spark, awkward_dir):
    lines_df, grid = Dataset(spark, awkward_dir).lines_and_grid()
    cutoff = RollingCutoffs(grid.at(5))
    history_df = lines_df.where(col("invoice_ts") < timestamp_ntz_lit(cutoff.first))
    expected_df = customer_features(history_df.repartition(7), cutoff)
    assert_same_rows(customer_features(lines_df, cutoff), expected_df)


def test_cleaning_converts_nan_to_null_and_is_idempotent(spark):
    raw_lines = [
        line(1, " C1", day(0), 2, NAN),
        line(1, "C", day(0), 0, INFINITY),
        line(1, None, day(0), -2),
    ]
    cleaned_df = log(spark, raw_lines)
    assert collect_sorted_tuples(
        cleaned_df, "line_id", "unit_price", "revenue", "is_cancellation"
    ) == [
        (1, None, None, False),
        (2, INFINITY, None, True),
        (3, 1.0, -2.0, False),
    ]
    assert_same_rows(clean_lines(cleaned_df), cleaned_df)


def test_label_is_null_until_log_covers_horizon(spark):
    lines_df = log(spark, [line(1, "1", day(10)), line(2, "C2", day(50))])
    request_rows = [
        (1, day(10)),
        (1, day(20)),
        (1, day(20, 1)),
        (2, day(21)),
        (3, day(0)),
        (None, day(0)),
    ]
    requests_df = frame(
        spark, "customer_id long, event_timestamp timestamp_ntz", request_rows
    )
    labels = collect_sorted_tuples(label_frame(requests_df, lines_df))
    assert [label for *_, label in labels] == [None, 1, 0, None, None, 0]


def test_activity_score_is_numerically_stable_for_events_centuries_apart(spark):
    timestamps = [at("1900-01-01"), day(0), day(14), day(14)]
    schema = "customer_id long, event_ts timestamp_ntz, dwell_seconds double"
    score = activity_scores(
        frame(spark, schema, [(1, ts, 2.0) for ts in timestamps])
    ).first()
    assert tuple(score) == (1, day(14), 4, pytest.approx(2.5), pytest.approx(5.0))


def test_large_quantities_do_not_overflow(spark):
    lines_df = log(spark, [line(1, "1", day(0), 2**62)] * 2)
    assert (
        customer_features(lines_df, RollingCutoffs(day(1))).first().avg_basket_size
        == 2.0**63
    )
