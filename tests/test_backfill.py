import logging

import pytest
from pyspark.sql.functions import col

from cutline.config import WindowConfig
from cutline.features.customer import rfm_features
from cutline.files import CommitLog
from cutline.functions.time import timestamp_ntz_lit
from cutline.monitoring.invoice_log import measure_late_arrival_impact
from cutline.operators.cutoffs import CUTOFF
from cutline.plans import backfill, ingest, upkeep
from cutline.queries import preparation_sql
from cutline.queries.dataset import Dataset
from cutline.store import offline
from cutline.store.definitions import RFM
from cutline.store.feature_store import FeatureStore
from tests.builders import day, line, log, write_file, write_log
from tests.compare import assert_same_rows, run_sql, list_files, collect_sorted_tuples
from tests.stops import Stopped, inject_failure_once


def test_cleaning_logs_count_of_lines_without_customer(spark, tmp_path, caplog):
    path = write_log(
        tmp_path / "log.parquet", [line(None, "1", day(0)), line(1, "2", None)]
    )
    with caplog.at_level(logging.INFO, "cutline"):
        assert ingest.clean_log(spark, path, str(tmp_path)).count() == 1
    assert "1 of 2 lines had no customer" in caplog.text


def test_backfill_rerun_overwrites_views(spark, awkward_dir, tmp_path, monkeypatch):
    log_path = Dataset(spark, awkward_dir).log_path
    store_dir = f"{tmp_path}/store"
    inject_failure_once(monkeypatch, offline, "write_view", call_no=2)
    with pytest.raises(Stopped):
        backfill.backfill(spark, log_path, store_dir)
    features_df = backfill.read_customer_features(
        backfill.backfill(spark, log_path, store_dir)
    )
    assert_same_rows(
        features_df, run_sql(preparation_sql.FEATURE_BACKFILL, awkward_dir)
    )

    insufficient_history = [line(1, "1", day(0)), line(1, "2", day(120, -1))]
    short_log_path = write_log(tmp_path / "short.parquet", insufficient_history)
    for view in backfill.backfill(spark, short_log_path, store_dir).views:
        stored_df = spark.read.parquet(view.path)
        assert stored_df.isEmpty() and stored_df.schema == view.schema


def test_materializing_ranges_matches_full_backfill_and_preserves_other_partitions(
    spark, awkward_dir, folder, monkeypatch
):
    lines_df = Dataset(spark, awkward_dir).lines()
    backfill.materialize(lines_df, folder, day(300), None)
    later_partition_files = list_files(folder)
    inject_failure_once(monkeypatch, offline, "write_dates", call_no=2)
    with pytest.raises(Stopped):
        backfill.materialize(lines_df, folder, None, day(300))
    store = backfill.materialize(lines_df, folder, None, day(300))
    assert later_partition_files < list_files(folder)
    expected = run_sql(preparation_sql.FEATURE_BACKFILL, awkward_dir)
    assert_same_rows(backfill.read_customer_features(store), expected)


def test_materialize_clears_cutoff_with_no_remaining_rows(spark, folder):
    windows = WindowConfig(10, 10, 10)
    retained_lines = [line(1, "1", day(0)), line(1, "C3", day(30))]
    backfill.materialize(
        log(spark, [*retained_lines, line(2, "2", day(15))]),
        folder,
        None,
        None,
        windows,
    )
    store = backfill.materialize(
        log(spark, retained_lines), folder, day(20), day(21), windows
    )
    for view in store.views:
        assert collect_sorted_tuples(view.read(spark), "customer_id", CUTOFF) == [
            (1, day(10))
        ]


def test_materialize_preserves_partitions_after_end_of_log(spark, folder):
    windows = WindowConfig(10, 10, 10)
    lines = [line(1, "1", day(n)) for n in (0, 15, 30)]
    backfill.materialize(log(spark, lines), folder, None, None, windows)
    published_files = list_files(folder)
    backfill.materialize(log(spark, lines[:1]), folder, None, None, windows)
    assert list_files(folder) == published_files


def test_materialize_rejects_unpartitioned_view(spark, folder):
    write_file(f"{folder}/{RFM.name}/all.parquet", RFM.schema, [(1, day(0))])
    lines_df = log(spark, [line(1, "1", day(0)), line(1, "2", day(120))])
    with pytest.raises(ValueError, match="not partitioned by date"):
        backfill.materialize(lines_df, folder, None, None)


def test_materialize_reuses_windows_and_cutoffs_from_full_backfill(spark, folder):
    windows = WindowConfig(10, 10, 10)
    lines = [line(1, str(n), day(n)) for n in (0, 5, 15, 25, 40)]
    backfill.backfill_lines(log(spark, lines), folder, windows)
    store = backfill.materialize(log(spark, lines[1:3]), folder, day(0), day(99))
    rfm_df = store.view(RFM.name).read(spark)
    assert collect_sorted_tuples(rfm_df, CUTOFF, "tenure_days") == [
        (day(10), 5),
        (day(20), 15),
    ]
    with pytest.raises(ValueError, match="was computed with"):
        backfill.materialize(log(spark, lines), folder, None, None, WindowConfig())


def test_materialize_populates_empty_store_once_history_is_sufficient(spark, folder):
    lines = [line(1, "1", day(0)), line(1, "2", day(120))]
    backfill.backfill_lines(log(spark, lines[:1]), folder)
    store = backfill.materialize(log(spark, lines), folder, None, None)
    assert collect_sorted_tuples(
        backfill.read_customer_features(store), "customer_id", CUTOFF
    ) == [(1, day(90))]


def test_extend_rfm_view_appends_each_cutoff_exactly_once(spark, folder, monkeypatch):
    def extend_view(lines, run_no, windows=WindowConfig()):
        stored_df = upkeep.extend_rfm_view(log(spark, lines), folder, run_no, windows)
        return collect_sorted_tuples(stored_df, CUTOFF, "run_no", "frequency")

    lines = [line(1, "1", day(10)), line(1, "2", day(95))]
    assert extend_view(lines, 1) == [] and not list_files(folder)
    lines.append(line(1, "3", day(130)))
    assert extend_view(lines, 2) == [(day(100), 2, 2)]

    published_files = list_files(folder)
    lines += [line(1, "older than all", day(3)), line(1, "late", day(50))]
    assert (
        extend_view(lines, 3) == [(day(100), 2, 2)]
        and list_files(folder) == published_files
    )

    lines.append(line(1, "4", day(160)))
    inject_failure_once(monkeypatch, CommitLog, "append")
    with pytest.raises(Stopped):
        extend_view(lines, 4)
    assert extend_view(lines, 4) == [(day(100), 2, 2), (day(130), 4, 2)]
    assert published_files < list_files(folder)
    with pytest.raises(ValueError, match="was started with"):
        extend_view(lines, 5, WindowConfig(step_days=7))


def test_late_arrival_impact_contains_complete_rfm_rows(spark, awkward_dir):
    lines_df, cutoffs = Dataset(spark, awkward_dir).lines_and_grid()
    changes_df = measure_late_arrival_impact(lines_df, cutoffs)
    restated_df = RFM.conform(
        changes_df.withColumnsRenamed({f"{f}_now": f for f in RFM.feature_names})
    )
    expected_df = rfm_features(lines_df, cutoffs).join(
        changes_df, ["customer_id", CUTOFF], "semi"
    )
    assert_same_rows(restated_df, expected_df)


def test_daily_view_has_one_partition_per_date(spark, folder):
    view = backfill.backfill_daily_rfm(
        log(spark, [line(1, "1", day(0)), line(1, "2", day(5))]),
        folder,
        WindowConfig(3, 1, 30),
    )
    assert offline.list_snapshot_dates(spark, view) == [day(3).date()]
    assert view.read(spark).where(col(CUTOFF) == timestamp_ntz_lit(day(3))).count() == 1


def test_adding_features_to_view_preserves_existing_features(
    spark, awkward_dir, folder
):
    dataset = Dataset(spark, awkward_dir)
    original_store = dataset.customer_store
    requests_df = dataset.table("entity_requests")
    upkeep.add_recent_browsing_features(
        original_store, RFM.name, dataset.events(), folder
    )
    updated_store = FeatureStore.load(spark, folder)
    added_features = set(updated_store.feature_names) - set(
        original_store.feature_names
    )
    assert added_features == {"n_events_30d", "days_since_event"}
    original_refs = original_store.feature_refs
    assert_same_rows(
        updated_store.retrieve(requests_df, original_refs),
        original_store.retrieve(requests_df, original_refs),
    )
