"""Backfill jobs: compute feature views from the log and write them to the offline store."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cutline.config import WindowConfig
from cutline.features.customer import customer_features
from cutline.features.dense import dense_rfm_features
from cutline.features.interactions import decayed_interactions
from cutline.features.rolling import product_rolling_aggregates
from cutline.operators.cleaning import prepare_lines
from cutline.operators.cutoffs import CUTOFF, RollingCutoffs, time_span
from cutline.operators.reshape import union_by_name
from cutline.plans.ingest import ingest_workbooks, read_log
from cutline.session import cached, run_in_parallel
from cutline.sources.workbooks import assign_line_ids
from cutline.store import offline
from cutline.store.definitions import (
    BEHAVIOR,
    BROWSING,
    PRODUCT_SALES,
    RFM,
    build_rfm_view,
)
from cutline.store.feature_store import FeatureStore
from cutline.store.grid import SnapshotGrid, resolve_windows
from cutline.store.online import ServingTable
from cutline.store.views import FeatureView


def customer_store(
    spark: SparkSession, store_dir: str, grid: SnapshotGrid | None = None
) -> FeatureStore:
    """Return a store of both customer views in ``store_dir``, using the saved grid by default."""
    grid = grid or SnapshotGrid.load(spark, store_dir)
    views = build_rfm_view(resolve_windows(grid, None).window_days), BEHAVIOR
    return FeatureStore(spark, [view.stored_in(store_dir) for view in views], grid)


def read_customer_features(store: FeatureStore) -> DataFrame:
    """Left join the RFM and behaviour views, with nulls where there is no behaviour row."""
    rfm_df, behavior_df = (
        store.view(view.name).read(store.spark) for view in (RFM, BEHAVIOR)
    )
    return rfm_df.join(behavior_df, [*RFM.keys, CUTOFF], "left")


def read_offline_and_serving(
    store: FeatureStore, serving_table: ServingTable
) -> DataFrame:
    """Union the offline and online customer features, with the source in the ``store`` column."""
    columns = [
        *RFM.keys,
        "rfm_ts",
        *RFM.feature_names,
        "behavior_ts",
        *BEHAVIOR.feature_names,
    ]
    rfm_df, behavior_df = (
        store.view(view.name)
        .read(store.spark)
        .withColumn(f"{view.alias}_ts", col(CUTOFF))
        for view in (RFM, BEHAVIOR)
    )
    sources = {
        "offline": rfm_df.join(behavior_df, [*RFM.keys, CUTOFF], "left"),
        "online": serving_table.read(),
    }
    return union_by_name(
        [
            df.select(lit(source).alias("store"), *columns)
            for source, df in sources.items()
        ]
    )


def backfill(
    spark: SparkSession,
    log_path: str,
    store_dir: str,
    windows: WindowConfig = WindowConfig(),
) -> FeatureStore:
    """Overwrite both customer views for every rolling cutoff, partitioned by date.

    A log that is too short for a single cutoff produces empty views with the expected schema.
    """
    return backfill_lines(read_log(spark, log_path), store_dir, windows)


def backfill_workbooks(
    spark: SparkSession,
    workbooks: DataFrame | str,
    store_dir: str,
    windows: WindowConfig = WindowConfig(),
) -> FeatureStore:
    """Backfill the customer views from a workbook table or a folder of xlsx files."""
    lines = prepare_lines(
        assign_line_ids(ingest_workbooks(spark, workbooks, store_dir))
    )
    return backfill_lines(lines, store_dir, windows)


def backfill_lines(
    lines: DataFrame, store_dir: str, windows: WindowConfig = WindowConfig()
) -> FeatureStore:
    """Backfill the customer views from cleaned invoice lines."""
    cutoffs = RollingCutoffs.of_log(lines, windows)
    grid = SnapshotGrid(windows, cutoffs.first, cutoffs.count)
    store = customer_store(lines.sparkSession, store_dir, grid)
    write_view = partial(offline.write_view, store_dir=store_dir)
    _write_customer_views(store, customer_features(lines, cutoffs), write_view)
    grid.save(store.spark, store_dir)
    return store


def materialize(
    lines: DataFrame,
    store_dir: str,
    start: datetime | None,
    end: datetime | None,
    windows: WindowConfig | None = None,
    *,
    as_known_then: bool = False,
) -> FeatureStore:
    """Overwrite only the customer view partitions for cutoffs in ``[start, end)``.

    Uses the store's windows and cutoffs; a new store derives them from the full log. Tenure also
    uses the full log, so any sequence of ranges produces the same rows as a full backfill. Without
    an ``end``, the range stops at the end of the log, so a short log deletes no later partitions.
    With ``as_known_then``, each cutoff uses only the lines loaded before it.
    """
    spark = lines.sparkSession
    grid = SnapshotGrid.load(spark, store_dir)
    windows = resolve_windows(grid, windows)
    n_stored = grid.count if grid else 0
    first_cutoff = grid.first if n_stored else None
    all_cutoffs = RollingCutoffs.within(
        time_span(lines, "invoice_ts"), windows, first_cutoff
    )
    if end:
        all_cutoffs = replace(all_cutoffs, count=max(all_cutoffs.count, n_stored))
    cutoffs = replace(
        all_cutoffs.between(start, end), known_by="loaded_ts" if as_known_then else None
    )
    dates = {cutoffs.at(index).date() for index in range(cutoffs.count)}

    def overwrite_partitions(view: FeatureView, df: DataFrame) -> FeatureView:
        stale_dates = dates.intersection(offline.list_snapshot_dates(spark, view))
        return offline.overwrite_date_partitions(view, df, store_dir, stale_dates)

    grid = SnapshotGrid(
        windows, all_cutoffs.first, max(n_stored, all_cutoffs.between(None, end).count)
    )
    grid.save(spark, store_dir)
    store = customer_store(spark, store_dir, grid)
    _write_customer_views(
        store, customer_features(lines, cutoffs), overwrite_partitions
    )
    return store


def materialize_and_serve(
    lines: DataFrame,
    store_dir: str,
    serving_dir: str,
    start: datetime | None,
    end: datetime | None,
) -> ServingTable:
    """Materialize a range and refresh the serving table to sync it with the offline store."""
    store = materialize(lines, store_dir, start, end)
    serving_table = ServingTable(store, serving_dir)
    serving_table.refresh()
    return serving_table


def backfill_daily_rfm(
    lines: DataFrame, store_dir: str, windows: WindowConfig = WindowConfig()
) -> FeatureView:
    """Write the RFM view with daily snapshots, partitioned by date."""
    cutoffs = RollingCutoffs.of_log(lines, replace(windows, step_days=1))
    view = build_rfm_view(windows.window_days)
    return offline.write_view(view, dense_rfm_features(lines, cutoffs), store_dir)


def backfill_product_sales(
    lines: DataFrame, store_dir: str, windows: WindowConfig = WindowConfig()
) -> FeatureView:
    """Write the product view of rolling orders, units and prices."""
    sales_df = product_rolling_aggregates(lines, RollingCutoffs.of_log(lines, windows))
    return offline.write_view(PRODUCT_SALES, sales_df, store_dir)


def add_browsing_view(
    store: FeatureStore, events: DataFrame, cutoffs: RollingCutoffs, store_dir: str
) -> FeatureStore:
    """Write a view of browsing features and return the store that includes it.

    The view has one row per RFM row. Missing values are zero-filled; otherwise retrieval would
    fall back to a stale snapshot for a customer who has stopped browsing.
    """
    join_keys = [*RFM.keys, CUTOFF]
    spine_df = store.view(RFM.name).read(store.spark).select(*join_keys)
    browsing_df = spine_df.join(
        decayed_interactions(events, cutoffs), join_keys, "left"
    ).fillna(0)
    return store.with_view(offline.write_view(BROWSING, browsing_df, store_dir))


def _write_customer_views(
    store: FeatureStore,
    features_df: DataFrame,
    write_view: Callable[[FeatureView, DataFrame], object],
) -> None:
    """Write both views from cached features. Only customers with an order get a behaviour row."""
    with cached(features_df):
        run_in_parallel(
            store.spark,
            [
                partial(write_view, store.view(RFM.name), features_df),
                partial(
                    write_view,
                    store.view(BEHAVIOR.name),
                    features_df.where(col("frequency") > 0),
                ),
            ],
        )
