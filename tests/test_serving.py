"""Test that the serving table syncs with the offline store and serves lookups independently."""

from dataclasses import replace

import pytest

from cutline.config import WindowConfig
from cutline.plans import backfill
from cutline.store import offline
from cutline.store.definitions import CUSTOMER
from cutline.store.feature_store import FeatureStore, UnknownFeatureError
from cutline.store.online import ServingTable
from cutline.store.views import Feature, FeatureView
from tests.builders import day, frame, line, log, write_file
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    list_files,
    collect_sorted_tuples,
)
from tests.stops import Stopped, inject_failure_once

LEVEL_VIEW = FeatureView("levels", "level", (CUSTOMER,), (Feature("v", "Int64"),))


def levels(spark, *rows):
    return frame(
        spark,
        LEVEL_VIEW.schema,
        [(key, day(day_offset), value) for key, day_offset, value in rows],
    )


def test_refresh_propagates_updates_and_deletes(spark, folder):
    initial_df = levels(
        spark, (1, 1, 11), (1, 2, 12), (2, 1, 21), (2, 2, 22), (3, 2, 32), (4, 3, 43)
    )
    view = offline.write_view(LEVEL_VIEW, initial_df, folder)
    serving = ServingTable(FeatureStore(spark, [view]), f"{folder}/serving")

    def refresh_and_read():
        serving.refresh()
        return [
            value
            for _, value in collect_sorted_tuples(serving.read(), "customer_id", "v")
        ]

    assert refresh_and_read() == [12, 22, 32, 43]
    offline.overwrite_date_partitions(
        LEVEL_VIEW, levels(spark, (1, 2, 10), (4, 2, 42), (5, 2, 52)), folder
    )
    assert refresh_and_read() == refresh_and_read() == [10, 21, 43, 52]
    offline.overwrite_date_partitions(LEVEL_VIEW, levels(spark, (3, 0, 30)), folder)
    offline.overwrite_date_partitions(
        LEVEL_VIEW, levels(spark), folder, outdated=[day(3).date()]
    )
    assert refresh_and_read() == [10, 21, 30, 42, 52]
    offline.write_view(LEVEL_VIEW, levels(spark, (2, 0, 20)), folder)
    assert refresh_and_read() == [20]


def test_refresh_writes_only_changed_entities(spark, folder):
    view = offline.write_view(
        LEVEL_VIEW, levels(spark, *[(n, n % 9, n) for n in range(90)]), folder
    )
    serving = ServingTable(FeatureStore(spark, [view]), f"{folder}/serving")
    serving.refresh()
    initial_files = list_files(f"{folder}/serving")
    offline.overwrite_date_partitions(LEVEL_VIEW, levels(spark, (7, 20, 0)), folder)
    serving.refresh()
    new_files = list_files(f"{folder}/serving") - initial_files
    written_df = spark.read.parquet(
        *[path for path in new_files if path.endswith(".parquet")]
    )
    assert collect_sorted_tuples(written_df, "customer_id") == [(7,)]


def test_refresh_reloads_externally_overwritten_view(spark, folder):
    view = replace(
        LEVEL_VIEW,
        path=write_file(f"{folder}/v.parquet", LEVEL_VIEW.schema, [(1, day(5), 1)]),
    )
    serving = ServingTable(FeatureStore(spark, [view]), f"{folder}/serving")
    serving.refresh()
    write_file(view.path, LEVEL_VIEW.schema, [(1, day(4), 2), (2, day(4), 3)])
    serving.refresh()
    assert collect_sorted_tuples(serving.read()) == [(1, day(4), 2), (2, day(4), 3)]


def test_rerun_completes_interrupted_range_materialization(spark, folder, monkeypatch):
    retained_lines = [
        line(1, "1", day(0)),
        line(1, None, day(15)),
        line(3, "C2", day(30)),
    ]
    store_dir = f"{folder}/store"
    serving_dir = f"{folder}/serving"
    full_log = log(
        spark, [*retained_lines, line(1, "3", day(16)), line(2, "4", day(15))]
    )
    store = backfill.backfill_lines(full_log, store_dir, WindowConfig(10, 10, 10))
    ServingTable(store, serving_dir).refresh()

    materialize_args = (
        log(spark, retained_lines),
        store_dir,
        serving_dir,
        day(20),
        day(21),
    )
    inject_failure_once(monkeypatch, ServingTable, "refresh")
    with pytest.raises(Stopped):
        backfill.materialize_and_serve(*materialize_args)
    served_df = backfill.materialize_and_serve(*materialize_args).read()
    assert collect_sorted_tuples(served_df, "customer_id", "rfm_ts", "behavior_ts") == [
        (1, day(20), day(10))
    ]
    rebuilt_table = ServingTable(store, f"{folder}/afresh")
    rebuilt_table.refresh()
    assert_same_rows(served_df, rebuilt_table.read())


def test_lookups_apply_ttl_and_read_only_serving_table(spark, folder):
    view = offline.write_view(
        LEVEL_VIEW, levels(spark, (1, 9, 1), (2, 10, 2), (3, 99, None)), folder
    )
    serving = ServingTable(
        FeatureStore(spark, [replace(view, ttl_days=30)]), f"{folder}/serving"
    )
    keys = frame(spark, "customer_id long", [(None,), (1,), (2,), (2,), (3,), (4,)])
    with pytest.raises(FileNotFoundError):
        serving.look_up(keys, ["levels:v"], day(40))
    serving.refresh()
    with pytest.raises(UnknownFeatureError):
        serving.look_up(keys, ["levels:w"], day(40))

    result = serving.look_up(keys, ["levels:v"], day(40))
    assert view.path not in get_physical_plan(result)
    assert [row[1:] for row in collect_sorted_tuples(result)] == [
        *[("missing", None, None), ("expired", None, None), ("found", day(10), 2)],
        *[("found", day(10), 2), ("found", day(99), None), ("missing", None, None)],
    ]
