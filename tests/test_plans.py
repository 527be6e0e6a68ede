"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from cutline.features.customer import customer_features
from cutline.features.labels import purchase_labels
from cutline.plans import backfill, scoring
from cutline.queries import evaluation, features, retrieval
from cutline.queries.dataset import Dataset
from cutline.store import offline
from cutline.store.retrieval import Visibility
from tests.compare import assert_same_rows, get_physical_plan


def count_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}$", plan, re.MULTILINE))


def test_backfill_prunes_columns_and_pushes_down_time_filters(spark, small_dir):
    plan = get_physical_plan(
        customer_features(*Dataset(spark, small_dir).lines_and_grid())
    )
    assert not re.search(r"ReadSchema:.*(description|country|loaded_ts)", plan)
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(invoice_ts.*LessThan\(invoice_ts", plan
    )


@pytest.mark.parametrize("compute", [customer_features, purchase_labels])
def test_cutoff_assignment_avoids_timestamp_subtraction_on_small_grid(
    spark, small_dir, compute
):
    plan = get_physical_plan(compute(*Dataset(spark, small_dir).lines_and_grid()))
    assert not re.search(r"invoice_ts#\d+ - ", plan)


def test_customer_aggregates_sort_by_customer_id_first(spark, small_dir):
    plan = get_physical_plan(
        customer_features(*Dataset(spark, small_dir).lines_and_grid())
    )
    assert set(re.findall(r"Arguments: \[(\w+)#\w+ ASC", plan)) == {"customer_id"}


def test_labels_use_one_shuffle_and_no_join(spark, small_dir):
    plan = get_physical_plan(features.label_spine(spark, small_dir))
    assert count_nodes(plan, "Exchange") == 1 and "Join" not in plan


def test_views_with_same_entity_share_one_shuffle(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    store = dataset.customer_store
    plan = get_physical_plan(
        store.retrieve(dataset.table("entity_requests"), store.feature_refs)
    )
    assert (
        count_nodes(plan, "Exchange") == count_nodes(plan, "Window") == 1
        and "Join" not in plan
    )


def test_retrieval_reads_only_requested_features(spark, small_dir):
    plan = get_physical_plan(retrieval.retrieve_multi_entity(spark, small_dir))
    assert not re.search(r"ReadSchema:.*(recency_days|tenure_days)", plan)


def test_top_prospects_applies_limit_before_shuffle(spark, small_dir):
    assert "100, Partial" in get_physical_plan(
        evaluation.top_prospects(spark, small_dir)
    )


@pytest.mark.usefixtures("tiny_slices")
def test_hot_key_is_partitioned_by_slice(spark, awkward_dir):
    plan = get_physical_plan(retrieval.point_in_time_join(spark, awkward_dir))
    assert re.search(r"hashpartitioning\(customer_id#\w+, _slice#", plan)
    assert not re.search(r"hashpartitioning\(customer_id#\w+, \d+\)", plan)


def test_scoring_reads_only_latest_rfm_partition(spark, small_dir, folder):
    store = backfill.backfill(spark, Dataset(spark, small_dir).log_path, folder)
    plan = get_physical_plan(scoring.latest_features(store))
    last_date = offline.list_snapshot_dates(spark, store.views[0])[-1]
    filters = re.findall(
        r"Location: .*customer_rfm_features.*\nPartitionFilters: (.*)", plan
    )
    assert filters and all(
        f">= {last_date}" in partition_filter for partition_filter in filters
    )
    assert "partial_max" in plan


@pytest.mark.parametrize("visibility", Visibility)
def test_history_pruning_preserves_results_for_short_time_range(
    spark, awkward_dir, visibility
):
    dataset = Dataset(spark, awkward_dir)
    store = dataset.customer_store
    refs = dataset.customer_store.feature_refs
    time_filter = "event_timestamp BETWEEN '2023-04-11' AND '2023-06-30' OR event_timestamp IS NULL"
    requests = dataset.table("entity_requests").where(time_filter)
    result = store.retrieve(requests, refs, visibility, provenance=True, brief=True)
    plan = get_physical_plan(result)
    assert "LeftSemi" in plan and "partial_max" in plan
    assert (
        visibility is Visibility.NIGHTLY
        or "LessThanOrEqual(event_timestamp,2023-0" in plan
    )
    assert_same_rows(
        result, store.retrieve(requests, refs, visibility, provenance=True)
    )
