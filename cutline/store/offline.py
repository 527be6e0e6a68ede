"""Offline store I/O for feature views. Rows are validated against the view before writing."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, max_by

from cutline.files import CommitLog, fingerprint
from cutline.sources.schemas import DATE, LONG
from cutline.store.tables import (
    SNAPSHOT_DATE,
    rebalance_by_snapshot_date,
    collect_distinct_dates,
    is_in_dates,
    list_partition_dates,
    write_dates,
    write_table,
)
from cutline.store.views import FeatureView


def write_view(view: FeatureView, rows: DataFrame, store_dir: str) -> FeatureView:
    """Overwrite ``view`` with ``rows``, partitioned by date, and return the stored view."""
    stored_view = view.stored_in(store_dir)
    write_dates(
        view.conform(rows),
        store_dir,
        view.name,
        view.time_field,
        keep_other_dates=False,
    )
    _open_change_log(rows.sparkSession, stored_view).append({"dates": None})
    return stored_view


def read_partitioned_view(spark: SparkSession, view: FeatureView) -> DataFrame:
    """Read a date-partitioned view, including ``snapshot_date`` for partition pruning."""
    return spark.read.schema(view.schema.add(SNAPSHOT_DATE, DATE)).parquet(view.path)


def read_date_partitions(
    spark: SparkSession, view: FeatureView, dates: Collection[str]
) -> DataFrame:
    """Read the given snapshot dates without scanning other partitions."""
    if not dates:
        return view.read(spark).limit(0)
    return view.conform(
        read_partitioned_view(spark, view).where(is_in_dates(col(SNAPSHOT_DATE), dates))
    )


def list_snapshot_dates(spark: SparkSession, view: FeatureView) -> list[date]:
    """List the partition dates of a date-partitioned view."""
    return [date.fromisoformat(day) for day in list_partition_dates(spark, view.path)]


def get_changed_dates(
    spark: SparkSession, view: FeatureView, seen: Any
) -> tuple[set[str] | None, Any]:
    """Return the dates written since checkpoint ``seen``, and the checkpoint for the next call.

    None means all dates. Changes to externally written views can only be detected by
    fingerprinting their files.
    """
    change_log = _open_change_log(spark, view)
    checkpoint = len(change_log) or fingerprint(spark, view.path)
    if checkpoint == seen:
        return set(), checkpoint
    if isinstance(checkpoint, int) and isinstance(seen, int) and seen < checkpoint:
        dates_per_write = [
            change_log.record(version + 1)["dates"]
            for version in range(seen, checkpoint)
        ]
        if None not in dates_per_write:
            return set().union(*dates_per_write), checkpoint
    return None, checkpoint


def overwrite_date_partitions(
    view: FeatureView, rows: DataFrame, store_dir: str, outdated: Collection[date] = ()
) -> FeatureView:
    """Overwrite the date partitions present in ``rows``, leaving other partitions untouched.

    Partitions listed in ``outdated`` are truncated if they receive no new rows.
    """
    rows = view.conform(rows)
    stored_view = view.stored_in(store_dir)
    write_dates(rows, store_dir, view.name, view.time_field)
    written_dates = collect_distinct_dates(rows, view.time_field)
    truncated_dates = set(map(str, outdated)) - written_dates
    for day in truncated_dates:
        write_table(rows.limit(0), stored_view.path, f"{SNAPSHOT_DATE}={day}")
    if written_dates or truncated_dates:
        _open_change_log(rows.sparkSession, stored_view).append(
            {"dates": sorted(written_dates | truncated_dates)}
        )
    return stored_view


def upsert_publications(
    view: FeatureView, incoming_df: DataFrame, store_dir: str
) -> FeatureView:
    """Upsert publications into a view with one row per entity and snapshot time.

    The latest publication replaces the whole row, and ``n_versions`` counts distinct publications.
    Rows are first appended to a history table, from which the affected partitions are rebuilt. The
    history is append-only and duplicates count once, so an interrupted upsert is safe to retry.
    """
    if not view.created_field:
        raise ValueError(
            f"view {view.name} has no publication time to rank corrections by"
        )
    spark = incoming_df.sparkSession
    history_path = f"{store_dir}/{view.name}_history"
    partitioned_df = rebalance_by_snapshot_date(
        view.conform(incoming_df), view.time_field
    )
    partitioned_df.write.mode("append").partitionBy(SNAPSHOT_DATE).parquet(history_path)

    history_df = read_partitioned_view(spark, replace(view, path=history_path))
    merged_df = (
        history_df.where(
            is_in_dates(
                col(SNAPSHOT_DATE), collect_distinct_dates(incoming_df, view.time_field)
            )
        )
        .groupBy(*view.keys, view.time_field)
        .agg(
            *[
                max_by(name, view.created_field).alias(name)
                for name in view.feature_names
            ],
            F.max(view.created_field).alias(view.created_field),
            count_distinct(view.created_field).alias("n_versions"),
        )
    )
    write_dates(merged_df, store_dir, view.name, view.time_field)
    return view.stored_in(store_dir)


def read_merged_view(spark: SparkSession, view: FeatureView) -> DataFrame:
    """Read a view written by ``upsert_publications``, with ``n_versions`` and ``snapshot_date``."""
    schema = view.schema.add("n_versions", LONG).add(SNAPSHOT_DATE, DATE)
    return spark.read.schema(schema).parquet(view.path)


def _open_change_log(spark: SparkSession, view: FeatureView) -> CommitLog:
    """Open the log of overwritten dates, stored outside the table to survive a full overwrite."""
    store_dir, separator, name = view.path.rpartition("/")
    return CommitLog(spark, f"{store_dir}{separator}_rewrites/{name}")
