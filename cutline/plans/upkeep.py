"""Maintenance jobs for existing feature views: add cutoffs, corrections and features."""

from dataclasses import asdict, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cutline.config import WindowConfig
from cutline.features.customer import rfm_features
from cutline.features.on_demand import with_recent_browsing
from cutline.files import CommitLog
from cutline.functions.time import micros_interval
from cutline.monitoring.invoice_log import measure_late_arrival_impact
from cutline.operators.cleaning import deduplicate_events
from cutline.operators.cutoffs import CUTOFF, RollingCutoffs, time_span
from cutline.operators.entities import compute_per_entity
from cutline.session import cached, run_in_parallel, staged
from cutline.sources.parquet import empty_table
from cutline.store import offline
from cutline.store.definitions import RECENT_BROWSING_FEATURES, RFM, build_rfm_view
from cutline.store.feature_store import FeatureStore
from cutline.store.views import Feature, FeatureView

RUN_NO = Feature("run_no", "Int64")


def extend_rfm_view(
    lines: DataFrame,
    store_dir: str,
    run_no: int,
    windows: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Incrementally add the cutoffs that the log now covers, and return the full stored view.

    The first run's cutoff grid is persisted with the store and resumed, so late-arriving lines
    neither shift cutoffs nor change published snapshots. Cutoffs are committed only after
    their data is written.
    """
    spark = lines.sparkSession
    view = (
        build_rfm_view(windows.window_days).with_features(RUN_NO).stored_in(store_dir)
    )
    commit_log = CommitLog(spark, f"{store_dir}/_cutoffs/{view.name}")
    last_commit = commit_log.latest()
    if last_commit and last_commit["windows"] != asdict(windows):
        raise ValueError(f"{view.path} was started with {last_commit['windows']}")

    resume_at = datetime.fromisoformat(last_commit["next"]) if last_commit else None
    cutoffs = RollingCutoffs.within(time_span(lines, "invoice_ts"), windows, resume_at)
    if cutoffs.count:
        rfm_df = rfm_features(lines, cutoffs).withColumn(
            RUN_NO.name, lit(run_no).cast("long")
        )
        with cached(rfm_df):
            offline.overwrite_date_partitions(view, rfm_df, store_dir)
        timestamps = [
            cutoffs.at(index).isoformat() for index in range(cutoffs.count + 1)
        ]
        commit_log.append(
            {
                "run_no": run_no,
                "cutoffs": timestamps[:-1],
                "next": timestamps[-1],
                "windows": asdict(windows),
            }
        )
    return (
        view.read(spark)
        if last_commit or cutoffs.count
        else empty_table(spark, view.schema)
    )


def publish_rfm(
    lines: DataFrame, cutoffs: RollingCutoffs, store_dir: str
) -> FeatureView:
    """Publish each RFM snapshot as known at its cutoff, to a view that supports corrections."""
    initial_snapshots = rfm_features(lines, replace(cutoffs, known_by="loaded_ts"))
    return _publish(initial_snapshots, col(CUTOFF), cutoffs, store_dir)


def restate_rfm(
    lines: DataFrame, cutoffs: RollingCutoffs, store_dir: str
) -> FeatureView:
    """Upsert a correction for each published RFM snapshot whose window has late-arriving lines."""
    column_renames = {f"{name}_now": name for name in RFM.feature_names}
    corrections = measure_late_arrival_impact(lines, cutoffs).withColumnsRenamed(
        column_renames
    )
    # A line loaded exactly at the cutoff is also late; add a microsecond so its correction is newer.
    return _publish(
        corrections, col("known_since") + micros_interval(1), cutoffs, store_dir
    )


def add_recent_browsing_features(
    store: FeatureStore, view_name: str, events: DataFrame, store_dir: str
) -> FeatureStore:
    """Add two telemetry features to a customer view and backfill every stored snapshot.

    The new table is written alongside the old one and then registered under the same name, so
    readers of the existing features are unaffected.
    """
    old_view = store.view(view_name)
    new_view = old_view.with_features(*RECENT_BROWSING_FEATURES)
    event_keys = ["customer_id", "event_ts"]
    deduped_events = compute_per_entity(
        events, event_keys, lambda df: deduplicate_events(df, *event_keys)
    )
    inputs = old_view.read_current(store.spark), deduped_events
    snapshots, staged_events = run_in_parallel(
        store.spark, [partial(staged, df, "widen") for df in inputs]
    )
    backfilled_df = with_recent_browsing(snapshots, staged_events)
    new_store = store.with_view(
        offline.write_view(new_view, backfilled_df, f"{store_dir}/with_recent_browsing")
    )
    new_store.register(store_dir)
    return new_store


def _publish(
    rows: DataFrame, time: Column, cutoffs: RollingCutoffs, store_dir: str
) -> FeatureView:
    """Upsert RFM rows with ``time`` as their created timestamp."""
    view = replace(
        build_rfm_view(cutoffs.window_days), created_field="created_timestamp"
    )
    with cached(
        view.conform(rows.withColumn(view.created_field, time))
    ) as publications:
        return offline.upsert_publications(view, publications, store_dir)
