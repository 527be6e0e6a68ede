"""Feature view registry and the retrieval API shared by training and scoring."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cutline.files import CommitLog
from cutline.functions.time import timestamp_ntz_lit
from cutline.operators.cutoffs import CUTOFF, TimeSpan, time_span
from cutline.store.grid import SnapshotGrid
from cutline.store.retrieval import Lookup, Visibility, match_snapshots, unpack_match
from cutline.store.tables import list_partition_dates
from cutline.store.views import FeatureView


class UnknownFeatureError(LookupError):
    """Raised when a requested view or feature is not defined in the store."""


class FeatureStore:
    """A collection of named feature views. Features are referenced as ``"view:feature"``.

    ``grid`` holds the windows and cutoffs used to compute the views from the transaction log.
    It is None for externally written views.
    """

    def __init__(
        self,
        spark: SparkSession,
        views: Sequence[FeatureView],
        grid: SnapshotGrid | None = None,
    ) -> None:
        self.spark = spark
        self.views = tuple(views)
        self.grid = grid
        require_unique_names([view.name for view in self.views], "view names")
        require_unique_names([view.alias for view in self.views], "view aliases")

    @classmethod
    def load(cls, spark: SparkSession, store_dir: str) -> FeatureStore:
        """Load the store from the latest registry entry in ``store_dir``."""
        views = _load_registered_views(_open_registry(spark, store_dir))
        if views is None:
            raise FileNotFoundError(f"no feature views are registered in {store_dir}")
        return cls(spark, views, SnapshotGrid.load(spark, store_dir))

    @classmethod
    def add_views(
        cls, spark: SparkSession, store_dir: str, views: Sequence[FeatureView]
    ) -> FeatureStore:
        """Register ``views`` in ``store_dir``, preserving any other registered views."""
        existing_views = _load_registered_views(_open_registry(spark, store_dir)) or ()
        store = reduce(
            cls.with_view,
            views,
            cls(spark, existing_views, SnapshotGrid.load(spark, store_dir)),
        )
        store.register(store_dir)
        return store

    def register(self, store_dir: str) -> None:
        """Validate the stored schemas, then save the definitions if they have changed."""
        for view in self.views:
            view.read(self.spark)
        if self.grid:
            self.grid.save(self.spark, store_dir)
        registry = _open_registry(self.spark, store_dir)
        if _load_registered_views(registry) != self.views:
            registry.append({"views": [asdict(view) for view in self.views]})

    def view(self, name: str) -> FeatureView:
        """Return the view with the given name."""
        for view in self.views:
            if view.name == name:
                return view
        raise UnknownFeatureError(f"unknown feature view {name!r}")

    def with_view(self, view: FeatureView) -> FeatureStore:
        """Return a copy of the store with ``view`` added, replacing any view of the same name."""
        views_by_name = {existing.name: existing for existing in self.views} | {
            view.name: view
        }
        return FeatureStore(self.spark, list(views_by_name.values()), self.grid)

    @property
    def feature_names(self) -> list[str]:
        """Feature names across all views, in declaration order."""
        return [name for view in self.views for name in view.feature_names]

    @property
    def feature_refs(self) -> list[str]:
        """Feature references across all views, formatted as ``"view:feature"``."""
        return [
            f"{view.name}:{name}" for view in self.views for name in view.feature_names
        ]

    def retrieve(
        self,
        frame: DataFrame,
        refs: Sequence[str],
        visibility: Visibility = Visibility.AS_OF,
        *,
        provenance: bool = False,
        split_hot_keys: bool = True,
        brief: bool = False,
    ) -> DataFrame:
        """Join features to each row of ``frame`` as of its ``event_timestamp``.

        Each view uses its own join keys, TTL and refresh cadence. All input rows and columns are
        preserved, and features are null when a view has no match.

        Args:
            provenance: Also add each view's match status and snapshot timestamps.
            split_hot_keys: Disable only if the frame and views have few rows per entity, such as
                one per cutoff. Disabling it skips the hot key detection pass.
            brief: Enable if the frame covers a short time range, such as a micro-batch. This adds
                a pass over the frame but avoids shuffling the views' full history.
        """
        lookups = self.lookups(refs, visibility)
        return _retrieve_features(
            frame, lookups, provenance, split_hot_keys=split_hot_keys, brief=brief
        )

    def retrieve_latest(self, view_name: str, refs: Sequence[str]) -> DataFrame:
        """Retrieve features for a view's ``latest_entities``, skipping its older snapshots."""
        view = self.view(view_name)
        latest_ts = self._latest_time(view)
        lookups = {
            name: replace(lookup, since=latest_ts) if lookup.view == view else lookup
            for name, lookup in self.lookups(refs).items()
        }
        frame = self._entities_at(view, latest_ts)
        return _retrieve_features(
            frame, lookups, provenance=False, split_hot_keys=False, brief=True
        )

    def latest_entities(self, view_name: str) -> DataFrame:
        """Return an entity frame of all entities present at the view's latest snapshot time."""
        view = self.view(view_name)
        return self._entities_at(view, self._latest_time(view))

    def lookups(
        self, refs: Sequence[str], visibility: Visibility = Visibility.AS_OF
    ) -> dict[str, Lookup]:
        """Resolve feature references to one lookup per view, keyed by temporary column name."""
        features_by_view = defaultdict(list)
        for ref in dict.fromkeys(refs):
            view_name, _, feature = ref.partition(":")
            view = self.view(view_name)
            if feature not in view.feature_names:
                raise UnknownFeatureError(
                    f"view {view_name!r} has no feature {feature!r}"
                )
            features_by_view[view].append(feature)
        return {
            f"_{view.alias}_match": Lookup(view, visibility, tuple(features))
            for view, features in features_by_view.items()
        }

    def _latest_time(self, view: FeatureView) -> datetime | None:
        """Return the latest snapshot time, reading only the last partition if it has rows."""
        last_dates = map(
            datetime.fromisoformat, list_partition_dates(self.spark, view.path)[-1:]
        )
        for since in (*last_dates, datetime.min):
            df = view.read(self.spark, TimeSpan(since, datetime.max))
            if latest_ts := time_span(df, view.time_field).last:
                return latest_ts
        return None

    def _entities_at(
        self, view: FeatureView, snapshot_ts: datetime | None
    ) -> DataFrame:
        entities_df = (
            view.read(self.spark, TimeSpan(snapshot_ts, snapshot_ts))
            .select(*view.keys)
            .distinct()
        )
        return entities_df.withColumn(CUTOFF, timestamp_ntz_lit(snapshot_ts))


def _retrieve_features(
    frame: DataFrame,
    lookups: Mapping[str, Lookup],
    provenance: bool,
    **join_options: bool,
) -> DataFrame:
    new_columns = [
        named_column
        for match_col, lookup in lookups.items()
        for named_column in unpack_match(
            col(match_col), lookup, provenance, col(CUTOFF)
        ).items()
    ]
    require_unique_names(
        [*frame.columns, *(name for name, _ in new_columns)], "result columns"
    )
    return (
        match_snapshots(frame, lookups, **join_options)
        .withColumns(dict(new_columns))
        .drop(*lookups)
    )


def _open_registry(spark: SparkSession, store_dir: str) -> CommitLog:
    return CommitLog(spark, f"{store_dir}/_registry")


def _load_registered_views(registry: CommitLog) -> tuple[FeatureView, ...] | None:
    record = registry.latest()
    return tuple(map(FeatureView.from_record, record["views"])) if record else None


def require_unique_names(names: Sequence[str], description: str) -> None:
    """Raise ``ValueError`` if ``names`` contains duplicates."""
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(f"{description} must be distinct: {', '.join(duplicates)}")
