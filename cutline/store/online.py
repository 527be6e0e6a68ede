"""Online serving table with one row per entity, holding its latest feature vector."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from cutline.functions.time import timestamp_ntz_lit
from cutline.operators.asof import get_latest_rows
from cutline.operators.cutoffs import time_span
from cutline.operators.reshape import union_by_name
from cutline.session import broadcast_if_small, run_in_parallel, staged
from cutline.sources.schemas import LONG, require_columns, schema_of
from cutline.store import offline
from cutline.store.feature_store import FeatureStore, require_unique_names
from cutline.store.keyed import KeyedTable
from cutline.store.retrieval import Visibility, is_within_ttl, unpack_match
from cutline.store.tables import is_in_dates
from cutline.store.views import FeatureView


class _ViewUpdate(NamedTuple):
    """A view's rows to upsert into the serving table, along with its read checkpoint.

    For each entity, a higher ``revision`` takes precedence even over a newer snapshot. This lets a
    restatement roll back to an older snapshot, or delete it with a tombstone (null timestamp).
    """

    rows: DataFrame
    mark: Any = None
    revision: int = 0


class ServingTable:
    """A materialized table of the latest snapshots of views that share an entity.

    Refreshes are atomic and write only the changed entities.
    """

    def __init__(self, store: FeatureStore, path: str) -> None:
        self._store = store
        self._path = path
        self._keys = list(_get_shared_keys(store.views))
        self._key_types = {
            key: store.views[0].schema[key].dataType for key in self._keys
        }
        column_types = dict(self._key_types)
        for view in store.views:
            column_types[_revision(view)] = LONG
            column_types |= {
                name: view.schema[field].dataType
                for field, name in _get_serving_column_map(view).items()
            }
        combine = partial(_get_latest_vectors, views=store.views)
        self._table = KeyedTable(
            store.spark, path, schema_of(**column_types), self._keys, combine
        )

    def read(self) -> DataFrame:
        """Return one row per entity with each view's ``<alias>_ts`` and features, ignoring TTL."""
        return _get_active_vectors(self._table.read(), self._store.views)

    def look_up(
        self, requests_df: DataFrame, refs: Sequence[str], as_of: datetime
    ) -> DataFrame:
        """Join the features in ``refs`` to ``requests_df``, reading only the serving table.

        Each view also adds ``<alias>_ts`` and ``<alias>_status``: found, missing, or expired if
        the snapshot is older than the view's TTL at ``as_of``.
        """
        lookups = self._store.lookups(refs)
        if not self._table.exists():
            raise FileNotFoundError(f"there is no serving table in {self._path}")
        require_columns(requests_df, schema_of(**self._key_types), "keys to look up")
        match_columns, new_columns = [], []
        for name, lookup in lookups.items():
            fields = [
                col(serving_col).alias(field)
                for field, serving_col in _get_serving_column_map(lookup.view).items()
            ]
            match_columns.append(
                when(isnotnull(fields[0]), struct(*fields)).alias(name)
            )
            new_columns += unpack_match(
                col(name), lookup, True, timestamp_ntz_lit(as_of)
            ).items()
        require_unique_names(
            [*requests_df.columns, *(name for name, _ in new_columns)], "result columns"
        )

        # A struct join key forces a separate shuffle of the feature vectors, which lets Spark
        # split skewed request partitions caused by a hot key.
        join_key = struct(*self._keys)
        vectors_df = self._table.read(among=requests_df.select(*self._keys))
        joined_df = requests_df.withColumn("_key", join_key).join(
            vectors_df.select(join_key.alias("_key"), *match_columns), "_key", "left"
        )
        return joined_df.withColumns(dict(new_columns)).drop("_key", *lookups)

    def refresh(self, until: datetime | None = None) -> None:
        """Incrementally apply changes made to the views since the last refresh.

        The result is equivalent to a full reload. ``until`` is an exclusive upper bound on
        publication time, for views that have one.
        """
        checkpoints = self._table.progress()
        views = self._store.views
        tasks = [
            (
                partial(self._publications, view, checkpoints.get(view.name), until)
                if view.created_field
                else partial(self._restatements, view, checkpoints.get(view.name))
            )
            for view in views
        ]
        updates = dict(zip(views, run_in_parallel(self._store.spark, tasks)))
        self._table.upsert(
            _build_feature_vectors(updates),
            **{v.name: update.mark for v, update in updates.items()},
        )

    def push(
        self, publications: Mapping[FeatureView, DataFrame], batch_id: int
    ) -> None:
        """Upsert a micro-batch of new rows for all views, without reading the offline store."""
        updates = {view: _ViewUpdate(df) for view, df in publications.items()}
        self._table.upsert(
            _build_feature_vectors(updates), batch_id, **self._table.progress()
        )

    def _publications(
        self, view: FeatureView, mark: str | None, until: datetime | None
    ) -> _ViewUpdate:
        """Read rows published since the high-water mark.

        The bound is inclusive in case rows with that timestamp were still being written.
        """
        df = view.read(self._store.spark)
        published_ts = col(view.created_field)
        if mark:
            df = df.where(
                published_ts >= timestamp_ntz_lit(datetime.fromisoformat(mark))
            )
        if until:
            df = df.where(published_ts < timestamp_ntz_lit(until))
        high_water_mark = time_span(df, view.created_field).last
        return _ViewUpdate(df, high_water_mark.isoformat() if high_water_mark else mark)

    def _restatements(
        self, view: FeatureView, mark: dict[str, Any] | None
    ) -> _ViewUpdate:
        """Build an update from the partitions rewritten since checkpoint ``mark``.

        Older partitions are read only for entities whose served snapshot was deleted.
        """
        spark = self._store.spark
        keys = self._keys
        snapshot_ts = col(view.time_field)
        dates, checkpoint = offline.get_changed_dates(
            spark, view, mark and mark["seen"]
        )
        revision = mark["revision"] + 1 if mark else 0
        make_update = partial(
            _ViewUpdate,
            mark={"seen": checkpoint, "revision": revision},
            revision=revision,
        )
        rewritten_df = (
            view.read(spark)
            if dates is None
            else offline.read_date_partitions(spark, view, dates)
        )
        if not mark or checkpoint == mark["seen"]:
            return make_update(rewritten_df)

        served_ts = col("_held_at")
        served_df = self.read().select(*keys, col(f"{view.alias}_ts").alias("_held_at"))
        is_invalidated = (
            isnotnull(served_ts) if dates is None else is_in_dates(served_ts, dates)
        )
        is_superseded = coalesce(snapshot_ts >= served_ts, isnotnull(snapshot_ts))
        joined_df = get_latest_rows(rewritten_df, keys, [view.time_field]).join(
            served_df, keys, "full"
        )
        changed_df = staged(joined_df.where(is_superseded | is_invalidated), "restated")
        deleted_keys_df = changed_df.where(~is_superseded).select(*keys)
        update_dfs = [view.conform(changed_df.where(is_superseded))]
        if not deleted_keys_df.isEmpty():
            update_dfs += [
                deleted_keys_df,
                view.read(spark).join(
                    broadcast_if_small(deleted_keys_df), keys, "semi"
                ),
            ]
        return make_update(union_by_name(update_dfs))


def get_feature_vectors_as_of(store: FeatureStore, as_of: datetime) -> DataFrame:
    """Reconstruct the serving table from the snapshots published and unexpired at ``as_of``."""

    def read_visible_snapshots(view: FeatureView) -> _ViewUpdate:
        is_published = Visibility.PUBLISHED.begins(view) <= timestamp_ntz_lit(as_of)
        within_ttl = is_within_ttl(view, col(view.time_field), timestamp_ntz_lit(as_of))
        return _ViewUpdate(view.read(store.spark).where(is_published & within_ttl))

    return _get_active_vectors(
        _build_feature_vectors(
            {view: read_visible_snapshots(view) for view in store.views}
        ),
        store.views,
    )


def look_up(keys_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Return the feature vector and an ``is_found`` flag for each distinct key without nulls."""
    flagged_df = vectors_df.withColumn("is_found", lit(True))
    joined_df = keys_df.dropna().distinct().join(flagged_df, keys_df.columns, "left")
    return joined_df.fillna(False, ["is_found"])


def _get_shared_keys(views: Sequence[FeatureView]) -> tuple[str, ...]:
    if len({view.keys for view in views}) != 1:
        raise ValueError("a serving table needs one or more views of the same entity")
    return views[0].keys


def _revision(view: FeatureView) -> str:
    return f"{view.alias}_revision"


def _get_serving_column_map(view: FeatureView) -> dict[str, str]:
    """Map a view's stored columns to their serving table names, in sort key order."""
    timestamp_columns = zip(
        view.version_fields, (f"{view.alias}_ts", f"{view.alias}_created_ts")
    )
    return dict(timestamp_columns) | {name: name for name in view.feature_names}


def _build_feature_vectors(updates: Mapping[FeatureView, _ViewUpdate]) -> DataFrame:
    renamed_dfs = [
        view.conform(update.rows)
        .withColumnsRenamed(_get_serving_column_map(view))
        .withColumn(_revision(view), lit(update.revision).cast(LONG))
        for view, update in updates.items()
    ]
    return _get_latest_vectors(union_by_name(renamed_dfs), list(updates))


def _get_latest_vectors(rows: DataFrame, views: Sequence[FeatureView]) -> DataFrame:
    """Return each view's latest values per entity.

    Rows from other views have nulls in that view's columns, so they rank lowest.
    """

    def get_latest_struct(view: FeatureView) -> Column:
        return F.max(
            struct(_revision(view), *_get_serving_column_map(view).values())
        ).alias(view.alias)

    keys = _get_shared_keys(views)
    latest_df = rows.groupBy(*keys).agg(*map(get_latest_struct, views))
    return latest_df.select(*keys, *[f"{view.alias}.*" for view in views])


def _get_active_vectors(
    vectors_df: DataFrame, views: Sequence[FeatureView]
) -> DataFrame:
    """Drop the revision columns and filter out entities no longer present in any view."""
    any_snapshot_ts = coalesce(*[f"{view.alias}_ts" for view in views])
    return vectors_df.where(isnotnull(any_snapshot_ts)).drop(*map(_revision, views))
