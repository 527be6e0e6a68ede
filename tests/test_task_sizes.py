"""Tests that larger inputs increase partition count rather than size, without changing results."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from cutline.features import interactions, on_demand, rolling
from cutline.operators.cutoffs import FEATURE_WINDOW
from cutline.plans import upkeep
from cutline.queries import features, features_sql, preparation_sql
from cutline.queries.dataset import SCHEMAS, Dataset
from tests.builders import NAN, day, line, write_file, write_log
from tests.compare import assert_same_rows, get_physical_plan, run_sql

TASK_ROWS = 200


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Build a skewed synthetic retail dataset with one hot customer and one hot product."""
    rng = random.Random(1)
    dataset = Dataset(spark, str(tmp_path_factory.mktemp("busy")))
    lines = []
    for n in range(3000):
        customer, product = (
            (0, "SHIP") if n % 100 == 0 else (rng.randrange(400), str(n % 150))
        )
        invoice = rng.choice([None, *[str(n // 2)] * 9])
        price = rng.choice([None, NAN, 1.5, 4.0])
        lines.append(
            line(customer, invoice, day(rng.randrange(240)), n % 3, price, product)
        )
    write_log(dataset.log_path, lines)
    requests = [(n, n % 400, day(rng.randrange(240))) for n in range(3000)]
    write_file(dataset.path("entity_requests"), SCHEMAS["entity_requests"], requests)
    return dataset


@pytest.fixture(autouse=True)
def small_tasks(spark):
    spark.conf.set("spark.cutline.taskRows", str(TASK_ROWS))
    yield
    spark.conf.unset("spark.cutline.taskRows")


def get_max_partition_rows(df) -> int:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def test_order_history_is_sorted_in_bounded_partitions(spark, shop):
    history_df = features.invoice_trailing_features(spark, shop.folder)
    assert get_max_partition_rows(history_df) < TASK_ROWS
    assert_same_rows(
        history_df, run_sql(features_sql.INVOICE_TRAILING_FEATURES, shop.folder)
    )


def test_request_time_features_are_computed_in_bounded_partitions(spark, shop):
    features_df = features.features_at_request_time(spark, shop.folder)
    assert get_max_partition_rows(features_df) < TASK_ROWS
    assert_same_rows(
        features_df, run_sql(features_sql.FEATURES_AT_REQUEST_TIME, shop.folder)
    )


def test_recent_browsing_is_counted_in_bounded_partitions(shop):
    events_df = shop.lines().select("customer_id", col("invoice_ts").alias("event_ts"))
    counts_df = on_demand.with_recent_browsing(shop.table("entity_requests"), events_df)
    assert get_max_partition_rows(counts_df) < TASK_ROWS


def find_cutoff_shuffles(df) -> list[str]:
    plan_lines = get_physical_plan(df).splitlines()
    return [
        text
        for text in plan_lines
        if "hashpartitioning" in text and "event_timestamp" in text
    ]


def test_customer_product_pairs_are_shuffled_before_cutoff_expansion(spark, shop):
    assert not find_cutoff_shuffles(features.customer_product_rfm(spark, shop.folder))


@pytest.mark.usefixtures("tiny_slices")
def test_skew_handling_preserves_customer_product_features(spark, shop):
    rfm_df = features.customer_product_rfm(spark, shop.folder)
    assert_same_rows(rfm_df, run_sql(features_sql.CUSTOMER_PRODUCT_RFM, shop.folder))


def test_product_orders_are_counted_in_bounded_partitions(shop):
    plan_lines = get_physical_plan(
        rolling.product_rolling_aggregates(*shop.lines_and_grid())
    ).splitlines()
    shuffles = [text for text in plan_lines if "hashpartitioning" in text]
    assert any("REPARTITION_BY_NUM" in text for text in shuffles)
    assert not any("invoice_no" in text for text in shuffles)


def test_skew_handling_preserves_product_aggregates(spark, shop):
    spark.conf.set("spark.cutline.minSliceRows", "2")
    spark.conf.set("spark.cutline.taskRows", "100")
    try:
        sales_df = rolling.product_rolling_aggregates(*shop.lines_and_grid())
    finally:
        spark.conf.unset("spark.cutline.minSliceRows")
    assert "Union" in get_physical_plan(sales_df)
    assert_same_rows(
        sales_df, run_sql(preparation_sql.PRODUCT_ROLLING_AGGREGATES, shop.folder)
    )


def find_auto_sized_shuffles(df) -> list[str]:
    plan_lines = get_physical_plan(df).splitlines()
    return [
        text
        for text in plan_lines
        if "hashpartitioning" in text and "BY_NUM" not in text
    ]


def test_request_time_feature_shuffles_use_explicit_partition_counts(spark, shop):
    assert not find_auto_sized_shuffles(
        features.features_at_request_time(spark, shop.folder)
    )


@pytest.mark.usefixtures("tiny_slices")
def test_invoice_exceeding_partition_size_is_counted_once(spark, folder):
    dataset = Dataset(spark, folder)
    small_invoices = [line(1, str(n), day(n), 1, 1.0, "A") for n in range(5)]
    write_log(
        dataset.log_path,
        [line(1, "huge", day(3), 1, 2.0, "A") for _ in range(2000)] + small_invoices,
    )
    write_file(
        dataset.path("entity_requests"), SCHEMAS["entity_requests"], [(1, 1, day(10))]
    )
    (row,) = features.features_at_request_time(spark, folder).collect()
    assert (row.frequency, row.monetary) == (6, 4005.0)


def browsing(dataset):
    """Build one synthetic browsing event per invoice line, then duplicate every event."""
    events_df = dataset.lines().select(
        col("line_id").alias("event_id"),
        "customer_id",
        col("invoice_ts").alias("event_ts"),
        when(col("quantity") == 1, "add_to_cart").alias("event_type"),
        col("unit_price").alias("dwell_seconds"),
    )
    return events_df.union(events_df)


def test_browsing_events_are_shuffled_once_before_cutoff_expansion(shop):
    decayed_df = interactions.decayed_interactions(
        browsing(shop), shop.lines_and_grid()[1]
    )
    assert not find_cutoff_shuffles(decayed_df) and not find_auto_sized_shuffles(
        decayed_df
    )


@pytest.mark.usefixtures("tiny_slices")
def test_browsing_events_are_deduplicated_for_skewed_customer(shop):
    cutoffs = shop.lines_and_grid()[1]
    events_df = browsing(shop).withColumn("customer_id", least("customer_id", lit(200)))
    windowed_df = cutoffs.assign(events_df.distinct(), "event_ts")
    expected_df = windowed_df.groupBy("customer_id", *cutoffs.keys).agg(
        count("*").alias("n_events")
    )
    decayed_df = interactions.decayed_interactions(events_df, cutoffs)
    assert_same_rows(decayed_df.select(*expected_df.columns), expected_df)


def test_adding_view_features_stages_inputs_in_bounded_partitions(
    spark, shop, folder, monkeypatch
):
    dataset = Dataset(spark, folder)
    max_partition_sizes = []
    original_staged = upkeep.staged
    published_df = shop.table("entity_requests").selectExpr(
        "customer_id",
        "event_timestamp",
        *[
            f"request_id AS {name}"
            for name in ("recency_days", "frequency", "tenure_days")
        ],
        "1d AS monetary",
        "event_timestamp + make_dt_interval(0, 0, 0, request_id) AS created_timestamp",
    )
    published_df.write.parquet(dataset.path("rfm_snapshots"))

    def measure_and_stage(df, purpose):
        max_partition_sizes.append(get_max_partition_rows(df))
        return original_staged(df, purpose)

    monkeypatch.setattr(upkeep, "staged", measure_and_stage)
    store = dataset.store_of(dataset.rfm)
    name = dataset.rfm.name
    extended_view = upkeep.add_recent_browsing_features(
        store, name, browsing(shop), f"{folder}/store"
    ).view(name)
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) < 2 * TASK_ROWS
    snapshot_groups = published_df.groupBy("customer_id", "event_timestamp")
    latest_df = snapshot_groups.agg(F.max("frequency").alias("frequency"))
    expected_df = on_demand.with_recent_browsing(latest_df, browsing(shop).distinct())
    assert_same_rows(
        extended_view.read(spark).select(*expected_df.columns), expected_df
    )


def test_distinct_products_per_customer_are_counted_without_cutoff_expansion(shop):
    lines_df, cutoffs = shop.lines_and_grid()
    lines_df = lines_df.withColumn("stock_code", nullif("stock_code", lit("7")))
    lookbacks = {"n": FEATURE_WINDOW}
    counts_df = cutoffs.count_distinct(
        lines_df, "invoice_ts", ["customer_id"], ["stock_code"], lookbacks
    )
    assert not find_cutoff_shuffles(counts_df)
    window_groups = cutoffs.assign(lines_df, "invoice_ts").groupBy(
        *cutoffs.keys, "customer_id"
    )
    assert_same_rows(
        counts_df,
        window_groups.agg(count_distinct("stock_code").alias("n")).where("n > 0"),
    )
