"""Test each report on small synthetic inputs against hand-calculated results."""

import math
from datetime import date

import pytest

from cutline.queries import evaluation, monitoring
from cutline.queries.dataset import SCHEMAS, Dataset
from tests.builders import INFINITY, NAN, day, line, add_line_ids, write_file
from tests.compare import collect_sorted_tuples

JANUARY = date(2023, 1, 1)
MARCH = date(2023, 3, 1)


@pytest.fixture
def report(spark, folder):
    """Return a function that runs a query on the given tables, leaving all other tables empty."""

    def run_query(query, **tables):
        dataset = Dataset(spark, folder)
        view_schemas = {
            "rfm_snapshots": dataset.rfm.schema,
            "behavior_snapshots": dataset.behavior.schema,
        }
        for name, schema in (SCHEMAS | view_schemas).items():
            write_file(dataset.path(name), schema, tables.get(name, []))
        return query(spark, folder)

    return run_query


def rfm(customer_id, snapshot_day, monetary, published=None):
    return (
        customer_id,
        day(snapshot_day),
        1,
        1,
        monetary,
        1,
        day(snapshot_day if published is None else published),
    )


def make_request_rows(*requests):
    return [
        (request_id, customer_id, day(day_offset))
        for request_id, (customer_id, day_offset) in enumerate(requests)
    ]


def make_score_rows(*rows):
    """Build score log rows at one cutoff from (version, customer, probability, outcome) tuples."""
    return [(score_id, *row[:2], day(0), *row[2:]) for score_id, row in enumerate(rows)]


def test_feature_drift(report):
    # The bin edges are five 1s and four 2s, so the values move from bins 0 and 5 to 9 and 10.
    rows = [rfm(1, 0, 1.0), rfm(2, 0, 2.0), rfm(1, 15, 3.0), rfm(2, 15, NAN)]
    drift = dict(
        collect_sorted_tuples(
            report(monitoring.feature_drift, rfm_snapshots=rows), "feature", "psi"
        )
    )
    zero_drift = dict.fromkeys(["recency_days", "frequency", "tenure_days"], 0)
    assert drift == pytest.approx(zero_drift | {"monetary": 4 / 7.5 * math.log(3)})


def test_feature_profile(report):
    rows = [
        rfm(1, 0, 9.0),
        rfm(1, 0, 1.0, published=2),
        rfm(2, 0, 5.0),
        rfm(3, 0, INFINITY),
    ]
    profile = report(monitoring.feature_profile, rfm_snapshots=rows).where(
        "feature = 'monetary'"
    )
    assert profile.first()[2:] == pytest.approx((3, 1, 3, math.sqrt(8), 1, 5))


def test_leakage_audit(report):
    late_snapshots = [rfm(1, 10, 2.0, published=13), rfm(2, 10, 3.0, published=11)]
    audit = report(
        monitoring.leakage_audit,
        rfm_snapshots=[rfm(1, 0, 1.0), *late_snapshots],
        entity_requests=make_request_rows((1, 9), (1, 12), (1, 13), (2, 10.5), (3, 12)),
    )
    assert collect_sorted_tuples(audit.drop("view_name")) == [
        (1, day(10), day(13), 86_400, day(0)),
        (3, day(10), day(11), 43_200, None),
    ]


def test_online_offline_skew(report):
    # Day 0.75 is before the first refresh; day 5.75 is before the refresh that loads the new value.
    skew = report(
        monitoring.online_offline_skew,
        rfm_snapshots=[rfm(1, 0.5, 1.0), rfm(1, 5.5, 2.0)],
        entity_requests=make_request_rows((1, 0.75), (1, 5.75), (1, 6), (2, 6)),
    )
    assert collect_sorted_tuples(
        skew.where("feature IN ('frequency', 'monetary')")
    ) == [
        (JANUARY, "frequency", 4, 1, 0, 0.25),
        (JANUARY, "monetary", 4, 1, 1, 0.5),
    ]


def test_feature_freshness(report):
    freshness = report(
        monitoring.feature_freshness,
        rfm_snapshots=[rfm(1, 30, 1.0), rfm(1, 30, 2.0, published=40)],
        entity_requests=make_request_rows((1, 29), (1, 60), (1, 65), (2, 65)),
    )
    assert collect_sorted_tuples(
        freshness.where("view_name LIKE '%rfm%'").drop("view_name")
    ) == [
        (JANUARY, 1, 0, 0, None, None),
        (MARCH, 3, 2, 1, 32.5, 35),
    ]


def test_active_customers(report):
    lines = [line(1, "1", day(0)), line(2, "2", day(10)), line(2, "3", day(95))]
    lines += [line(3, "4", day(100)), line(1, "C5", day(50)), line(4, "C6", day(150))]
    assert collect_sorted_tuples(
        report(monitoring.active_customers, invoice_lines=add_line_ids(lines))
    ) == [
        (day(90), 2, 2, 0, 0, 2),
        (day(120), 2, 1, 1, 1, 0),
    ]


def test_decile_lift(report):
    score_rows = make_score_rows(
        ("a", 1, 0.9, 1), ("a", 2, 0.5, 0), ("a", 3, 0.5, 1), ("a", 4, 0.1, 0)
    )
    assert collect_sorted_tuples(
        report(evaluation.decile_lift, score_log=score_rows).drop("model_version")
    ) == [
        (1, 1, 1, 0.9, 2, 0.5),
        (3, 1, 0, 0.5, 0, 0.5),
        (6, 1, 1, 0.5, 2, 1),
        (8, 1, 0, 0.1, 0, 1),
    ]


def test_calibration_table(report):
    score_rows = make_score_rows(
        ("a", 1, 1.0, 1), ("a", 2, 0.9375, 0), ("a", 3, 0.25, 1), ("a", 4, 1.5, 1)
    )
    assert collect_sorted_tuples(
        report(evaluation.calibration_table, score_log=score_rows)
    ) == [
        ("a", 2, 1, 0.25, 1, 0.75**2),
        ("a", 9, 2, 0.96875, 0.5, 0.9375**2 / 2),
    ]


def test_model_comparison(report):
    score_rows = make_score_rows(
        *[("a", 1, 0.0, 1), ("a", 1, 0.75, 1), ("a", 2, 0.25, 0), ("a", 3, 0.5, 0)],
        *[("b", 1, 0.5, 1), ("b", 2, 0.125, 0)],
    )
    comparison = report(evaluation.model_comparison, score_log=score_rows)
    assert collect_sorted_tuples(comparison) == [("a", "b", 2, 1, 0.1875, 1, 0.5)]


def test_prediction_summary_and_top_prospects(report):
    score_rows = make_score_rows(
        ("a", 1, 0.5, None), ("a", 2, 0.75, None), ("a", 3, 0.25, None)
    )
    summary = report(evaluation.prediction_summary, score_log=score_rows).first()
    assert (summary.n_customers, summary.n_predicted) == (3, 1)
    prospects = report(evaluation.top_prospects, score_log=score_rows)
    assert collect_sorted_tuples(prospects, "rank_no", "customer_id") == [
        (1, 2),
        (2, 1),
        (3, 3),
    ]


def test_ingest_audit(report):
    lines = [
        line(1, "A", day(0), loaded=day(2)),
        line(None, "C1", day(0)),
        line(1, "C2", day(0), price=NAN, loaded=day(2, microseconds=1)),
        line(1, None, None),
        line(1, "A", day(0), loaded=day(60)),
    ]
    audit = report(monitoring.ingest_audit, invoice_lines=add_line_ids(lines))
    completeness_cols = [
        "n_lines",
        "n_unattributed",
        "n_no_time",
        "n_no_invoice",
        "n_no_revenue",
    ]
    assert collect_sorted_tuples(
        audit,
        "month_start",
        *completeness_cols,
        "n_cancellations",
        "n_late",
        "n_repeated",
    ) == [
        (JANUARY, 4, 1, 1, 1, 1, 1, 1, 0),
        (MARCH, 1, 0, 0, 0, 0, 0, 1, 1),
    ]


def test_assign_cutoffs(report):
    # The first cutoff's feature window is days [10, 20) and its label horizon is days [20, 50).
    timestamps = [day(10, -1), day(10), day(20, -1), day(20), day(50)]
    lines = [line(1, "A", ts) for ts in timestamps] + [line(1, "C1", day(15))]
    calendar = [
        {
            "cutoff_id": cutoff_id,
            "cutoff_ts": day(cutoff_day),
            "window_days": window_days,
        }
        for cutoff_id, cutoff_day, window_days in [
            (1, 20, 10),
            (2, 200, 10),
            (3, 20, 0),
        ]
    ]
    result = report(
        monitoring.assign_cutoffs,
        invoice_lines=add_line_ids(lines),
        cutoff_calendar=calendar,
    )
    count_cols = [
        "n_window_lines",
        "n_window_purchases",
        "n_history_purchases",
        "n_label_purchases",
    ]
    assert collect_sorted_tuples(result, "cutoff_id", *count_cols) == [
        (1, 3, 2, 3, 1),
        (2, 0, 0, 5, 0),
    ]


def test_feature_signal(report):
    # Buyers have 8 and 2, non-buyers 2 and an imputed 0: three concordant pairs and one tie.
    snapshots = [rfm(1, 0, 8.0), rfm(2, 0, 2.0), rfm(3, 0, 2.0), rfm(4, 9, 99.0)]
    request_rows = [
        {
            "request_id": customer_id,
            "customer_id": customer_id,
            "event_timestamp": day(5),
            "purchased": outcome,
        }
        for customer_id, outcome in [(1, 1), (2, 1), (3, 0), (4, 0), (5, None)]
    ]
    signal = report(
        monitoring.feature_signal, rfm_snapshots=snapshots, entity_requests=request_rows
    )
    metric_cols = ["n_rows", "n_filled", "mean_buyers", "mean_others", "roc_auc"]
    metrics_by_feature = {
        feature: metrics
        for feature, *metrics in collect_sorted_tuples(signal, "feature", *metric_cols)
    }
    assert len(metrics_by_feature) == 9
    assert metrics_by_feature["monetary"] == [4, 1, 5.0, 1.0, 0.875]
    assert metrics_by_feature["return_rate"] == [4, 4, 0.0, 0.0, 0.5]
