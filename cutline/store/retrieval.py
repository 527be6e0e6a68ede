"""Point-in-time joins between an entity frame and feature view snapshots."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, isnull, lit, when

from cutline.functions.time import (
    days,
    micros_interval,
    timestamp_ntz_lit,
    next_midnight,
)
from cutline.operators.asof import AsOfSource, asof_join
from cutline.operators.cutoffs import CUTOFF, TimeSpan
from cutline.session import MAX_BROADCAST_ROWS
from cutline.sources.schemas import TIME, require_columns, schema_of
from cutline.store.views import FeatureView


class Visibility(Enum):
    """Policy for when a snapshot becomes visible to requests."""

    AS_OF = "as-of"
    """At or after the snapshot time. Features use only pre-cutoff data, so there is no leakage."""

    STRICT = "strict"
    """Strictly after the snapshot time."""

    PUBLISHED = "published"
    """At or after both the snapshot time and the publication time."""

    NIGHTLY = "nightly"
    """From the first midnight at or after publication, simulating a nightly serving refresh."""

    def begins(self, view: FeatureView) -> Column:
        """Return the earliest request time at which a row of ``view`` is visible."""
        snapshot_ts = col(view.time_field)
        published_ts = col(view.version_fields[-1])
        if self is Visibility.STRICT:
            return snapshot_ts + micros_interval(1)
        if self is Visibility.PUBLISHED:
            return greatest(snapshot_ts, published_ts)
        if self is Visibility.NIGHTLY:
            return next_midnight(published_ts - micros_interval(1))
        return snapshot_ts


@dataclass(frozen=True)
class Lookup:
    """A feature view and the visibility policy used to match its snapshots.

    ``since`` is a lower bound on snapshot time; the caller guarantees there is no earlier match.
    """

    view: FeatureView
    visibility: Visibility = Visibility.AS_OF
    features: tuple[str, ...] = ()
    since: datetime = datetime.min


def match_snapshots(
    frame: DataFrame,
    lookups: Mapping[str, Lookup],
    *,
    split_hot_keys: bool = True,
    brief: bool = False,
) -> DataFrame:
    """Add a struct per lookup with the latest visible snapshot's timestamps and features, or null.

    If a snapshot has several publications, the latest visible one is used. Views of the same
    entity share one shuffle. With ``brief``, views are first filtered to the frame's time range
    and, if the frame is small enough to broadcast, to its entity keys.
    """
    for view in (lookup.view for lookup in lookups.values()):
        keys = {key: view.schema[key].dataType for key in view.keys}
        require_columns(frame, schema_of(**keys, **{CUTOFF: TIME}), "entity frame")
    if brief:
        n_rows, min_ts, max_ts = frame.agg(
            count("*"), F.min(CUTOFF), F.max(CUTOFF)
        ).first()

    sources_by_keys = defaultdict(dict)
    for name, lookup in lookups.items():
        view, visibility = lookup.view, lookup.visibility
        # A nightly refresh also serves future-dated snapshots that were published early.
        until = (
            max_ts if brief and visibility is not Visibility.NIGHTLY else datetime.max
        )
        snapshots_df = view.read(frame.sparkSession, TimeSpan(lookup.since, until))
        if brief and n_rows <= MAX_BROADCAST_ROWS:
            snapshots_df = snapshots_df.join(
                broadcast(frame.select(*view.keys)), list(view.keys), "semi"
            )
        source = AsOfSource(
            snapshots_df, visibility.begins(view), view.version_fields, lookup.features
        )
        if brief:
            source = source.during(
                timestamp_ntz_lit(min_ts), timestamp_ntz_lit(max_ts), view.keys
            )
        sources_by_keys[view.keys][name] = source
    for keys, sources in sources_by_keys.items():
        frame = asof_join(frame, sources, keys, CUTOFF, split_hot_keys=split_hot_keys)
    return frame


def is_within_ttl(view: FeatureView, snapshot_ts: Column, as_of: Column) -> Column:
    """Return whether a snapshot's age is within the view's TTL (inclusive)."""
    return as_of <= snapshot_ts + days(view.ttl_days) if view.ttl_days else lit(True)


def unpack_match(
    match: Column, lookup: Lookup, provenance: bool, as_of: Column
) -> dict[str, Column]:
    """Extract feature columns (null if expired) and optional provenance from a match struct.

    The provenance columns are ``<alias>_status`` (found, expired or missing), ``<alias>_ts`` and,
    for views with a publication time, ``<alias>_created_ts``.
    """
    view = lookup.view
    within_ttl = is_within_ttl(view, match[view.time_field], as_of)
    valid_match = when(within_ttl, match)
    columns = {}
    if provenance:
        status = (
            when(isnull(match), "missing")
            .when(within_ttl, "found")
            .otherwise("expired")
        )
        columns[f"{view.alias}_status"] = status
        for suffix, field in zip(("ts", "created_ts"), view.version_fields):
            columns[f"{view.alias}_{suffix}"] = valid_match[field]
    return columns | {name: valid_match[name] for name in lookup.features}
