from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, xxhash64

from cutline.files import CommitLog, fingerprint
from cutline.plans.registration import apply_views
from cutline.queries import preparation_sql
from cutline.queries.dataset import Dataset
from cutline.sources.schemas import LONG, SchemaError, schema_of
from cutline.store import offline
from cutline.store.definitions import BEHAVIOR, CUSTOMER, PRODUCT, RFM
from cutline.store.feature_store import FeatureStore, UnknownFeatureError
from cutline.store.keyed import KeyedTable
from cutline.store.online import ServingTable, get_feature_vectors_as_of
from cutline.store.retrieval import Visibility
from cutline.store.views import Feature, FeatureView
from tests.builders import INFINITY, NAN, at, day, frame, write_file
from tests.compare import assert_same_rows, run_sql, list_files, collect_sorted_tuples
from tests.stops import Stopped, inject_failure_once

LEVEL_VIEW = FeatureView("levels", "level", (CUSTOMER,), (Feature("v", "Int64"),))
ENTITY_SCHEMA = "customer_id long, event_timestamp timestamp_ntz"
KEY_VALUE_SCHEMA = schema_of(key=LONG, value=LONG)


@pytest.fixture
def levels(tmp_path):
    rows = [
        (1, at("2023-04-01"), 10),
        (1, at("2023-05-01"), None),
        (2, at("2023-04-01"), 20),
    ]
    return replace(
        LEVEL_VIEW,
        path=write_file(tmp_path / "levels.parquet", LEVEL_VIEW.schema, rows),
    )


@pytest.mark.parametrize(
    ("visibility", "ttl_days", "expected"),
    [
        (Visibility.AS_OF, 0, [None, 10, 10, 10, None, 20, 20, None]),
        (Visibility.STRICT, 0, [None, None, 10, 10, 10, 20, 20, None]),
        (Visibility.AS_OF, 10, [None, 10, 10, None, None, None, None, None]),
    ],
)
def test_retrieval_respects_visibility_and_ttl(
    spark, levels, visibility, ttl_days, expected
):
    lookups = [(1, "03-31"), (1, "04-01"), (1, "04-11"), (1, "04-12"), (1, "05-01")]
    lookups += [(2, "12-01"), (2, "12-01"), (3, "04-01")]
    entity_df = frame(
        spark, ENTITY_SCHEMA, [(key, at(f"2023-{date}")) for key, date in lookups]
    )
    store = FeatureStore(spark, [replace(levels, ttl_days=ttl_days)])
    assert [
        v
        for *_, v in collect_sorted_tuples(
            store.retrieve(entity_df, ["levels:v"], visibility)
        )
    ] == expected


def test_retrieval_supports_composite_keys_custom_time_field_and_extra_columns(
    spark, tmp_path
):
    view = replace(LEVEL_VIEW, entities=(CUSTOMER, PRODUCT), time_field="taken")
    rows = [(1, "A", day(0), 5), (1, "B", day(0), 6)]
    view = replace(view, path=write_file(tmp_path / "pairs.parquet", view.schema, rows))
    schema = f"{ENTITY_SCHEMA}, stock_code string, tags map<string, long>, `a.b` long"
    entity_df = frame(spark, schema, [(1, day(1), "B", {"x": 1}, 2)])
    retrieved_df = FeatureStore(spark, [view]).retrieve(entity_df, ["levels:v"])
    assert tuple(retrieved_df.first()) == (1, day(1), "B", {"x": 1}, 2, 6)


def test_invalid_requests_fail_fast(spark, levels):
    store = FeatureStore(spark, [levels])
    entity_df = frame(spark, ENTITY_SCHEMA, [])
    for ref in ("other:v", "levels:w", "levels", "v"):
        with pytest.raises(UnknownFeatureError):
            store.retrieve(entity_df, [ref])
    for column in entity_df.columns:
        with pytest.raises(SchemaError, match=f"{column} is missing"):
            store.retrieve(entity_df.drop(column), ["levels:v"])
    with pytest.raises(ValueError, match="must be distinct: v"):
        store.retrieve(entity_df.withColumn("v", lit(1)), ["levels:v"])
    mistyped_store = FeatureStore(
        spark, [replace(levels, features=(Feature("v", "Float64"),))]
    )
    with pytest.raises(SchemaError, match="v is bigint, not double"):
        mistyped_store.retrieve(entity_df, ["levels:v"])


def test_applying_views_quarantines_registers_and_is_idempotent(spark, tmp_path):
    rows = [
        (1, day(0), -5.0, -1.0, 0, 0.99, NAN),
        (2, day(0), INFINITY, 1.0, -1, 0.0, None),
        (3, day(0), 1.0, 1.0, 1, 1.0, 0.0),
    ]
    view = replace(
        BEHAVIOR, path=write_file(tmp_path / "view.parquet", BEHAVIOR.schema, rows)
    )
    store = FeatureStore(spark, [view])
    store_dir = f"{tmp_path}/store"
    with pytest.raises(FileNotFoundError):
        FeatureStore.load(spark, store_dir)

    report = collect_sorted_tuples(apply_views(store, store_dir))
    registry_files = list_files(f"{store_dir}/_registry")
    assert collect_sorted_tuples(apply_views(store, store_dir)) == report
    assert list_files(f"{store_dir}/_registry") == registry_files
    assert FeatureStore.load(spark, store_dir).views == (view,)
    invalid_df = spark.read.parquet(f"{store_dir}/invalid_rows/{view.name}")
    assert collect_sorted_tuples(invalid_df, "customer_id", "invalid_features") == [
        (2, ["avg_order_value", "n_unique_products"]),
        (3, ["return_rate"]),
    ]


def test_view_with_schema_mismatch_is_not_registered(spark, levels, tmp_path):
    with pytest.raises(SchemaError):
        apply_views(
            FeatureStore(spark, [replace(RFM, path=levels.path)]), f"{tmp_path}/store"
        )
    assert not (tmp_path / "store").exists()


def test_commit_log_returns_latest_record(spark, folder):
    commit_log = CommitLog(spark, f"{folder}/journal")
    assert commit_log.latest() is None
    for i in range(12):
        commit_log.append({"n": i, "name": "é"})
        assert commit_log.latest() == {"n": i, "name": "é"}


def test_fingerprint_changes_only_when_table_changes(spark, folder):
    path = write_file(f"{folder}/table/1.parquet", KEY_VALUE_SCHEMA, [(1, 1)])
    initial_fingerprint = fingerprint(spark, f"{folder}/table")
    assert (
        fingerprint(spark, f"{folder}/table")
        == fingerprint(spark, path)
        == initial_fingerprint
    )
    write_file(f"{folder}/table/more/2.parquet", KEY_VALUE_SCHEMA, [(2, 2)])
    assert fingerprint(spark, f"{folder}/table") != initial_fingerprint


def test_upserts_compact_parts_and_ignore_replayed_batches(spark, folder):
    table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"], max_parts=2)
    assert collect_sorted_tuples(table.read()) == []
    expected = {}
    for batch_id, rows in enumerate(
        [[(1, 1), (2, 2)], [(2, None)], [(3, 3)], [], [(1, 9)]]
    ):
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, rows), batch_id)
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(1, -1)]), batch_id)
        expected |= dict(rows)
        assert dict(collect_sorted_tuples(table.read())) == expected
    assert len(table.unused_folders()) == 4


def test_small_upserts_do_not_rewrite_a_large_table(spark, folder):
    table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"], max_parts=2)
    table.upsert(
        spark.range(200_000).select("id", xxhash64("id")).toDF(*KEY_VALUE_SCHEMA.names)
    )
    (base_part,) = map(str, Path(folder).glob("part-*"))
    for value in range(3):
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(1, value)]))
    assert len(table.unused_folders()) == 2 and base_part not in table.unused_folders()
    assert collect_sorted_tuples(
        table.matching(frame(spark, KEY_VALUE_SCHEMA, [(1, None), (-1, None)]))
    ) == [(1, 2)]


def test_uncommitted_upsert_is_not_visible_to_readers(spark, folder, monkeypatch):
    table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"], max_parts=1)
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(1, 1)]))
    snapshot_df = table.read()
    inject_failure_once(monkeypatch, CommitLog, "append")
    with pytest.raises(Stopped):
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(1, 2)]))
    assert collect_sorted_tuples(table.read()) == [(1, 1)]
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(1, 2)]))
    assert (
        collect_sorted_tuples(table.read()),
        collect_sorted_tuples(snapshot_df),
    ) == ([(1, 2)], [(1, 1)])


def test_merged_view_is_independent_of_input_batching(
    spark, awkward_dir, folder, monkeypatch
):
    view = Dataset(spark, awkward_dir).rfm
    published_df = view.read(spark)
    first_df, second_df = published_df.randomSplit([1.0, 1.0], seed=1)
    inject_failure_once(monkeypatch, offline, "write_dates")
    with pytest.raises(Stopped):
        offline.upsert_publications(view, second_df, folder)
    for batch_df in (second_df, first_df, second_df):
        merged_view = offline.upsert_publications(view, batch_df, folder)
    expected = run_sql(preparation_sql.MERGE_SNAPSHOT_CORRECTIONS, awkward_dir)
    stored_df = offline.read_merged_view(spark, merged_view)
    assert_same_rows(stored_df.select(expected.column_names), expected)

    files_before = list_files(merged_view.path)
    single_date_df = published_df.where("date(event_timestamp) = '2023-04-11'")
    offline.upsert_publications(view, single_date_df, folder)
    changed_partitions = {
        Path(path).parent.name for path in files_before ^ list_files(merged_view.path)
    }
    assert changed_partitions == {"snapshot_date=2023-04-11"}


def test_serving_table_is_independent_of_refresh_schedule(spark, awkward_dir, folder):
    serving = ServingTable(Dataset(spark, awkward_dir).customer_store, folder)
    for until in (day(-400), day(150), day(150), day(400), None, None):
        serving.refresh(until)
    expected = run_sql(preparation_sql.ONLINE_STORE_REFRESH, awkward_dir)
    assert_same_rows(serving.read().select(expected.column_names), expected)


def test_refresh_reads_only_new_publications(spark, tmp_path):
    view = LEVEL_VIEW.published_at(f"{tmp_path}/view")
    write_file(f"{view.path}/1.parquet", view.schema, [(1, day(5), 10, day(5))])
    serving = ServingTable(FeatureStore(spark, [view]), f"{tmp_path}/serving")
    serving.refresh()
    appended_rows = [
        (1, day(1), 11, day(9)),
        (2, day(1), 20, day(4)),
        (3, day(5), 30, day(5)),
    ]
    write_file(f"{view.path}/2.parquet", view.schema, appended_rows)
    serving.refresh()
    assert collect_sorted_tuples(serving.read(), "customer_id", "v") == [
        (1, 10),
        (3, 30),
    ]


def test_expired_snapshots_are_not_served(spark, levels):
    store = FeatureStore(spark, [replace(levels, ttl_days=10)])
    assert collect_sorted_tuples(
        get_feature_vectors_as_of(store, at("2023-05-11"))
    ) == [(1, at("2023-05-01"), None)]
