"""Define cutoffs and assign rows to the cutoffs whose windows contain them.

Features for all cutoffs are computed in a single query plan. On a regular grid, a row's cutoffs are
found by timestamp arithmetic, or by binary search if the grid is small. A custom calendar uses an
equi-join on the week. All of these avoid a cross join between rows and cutoffs. Windows are
half-open: a row exactly at a cutoff belongs to the label window, not the feature window.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_get,
    bit_or,
    bool_or,
    call_function,
    col,
    collect_list,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)

from cutline.config import WindowConfig
from cutline.functions.time import (
    EPOCH,
    MICROS_PER_DAY,
    days,
    epoch_micros,
    micros_between,
    timestamp_ntz_lit,
    period_index,
)
from cutline.operators.reshape import union_by_name
from cutline.session import broadcast_if_small

CUTOFF = "event_timestamp"
FIRST_SEEN = "first_seen"
MAX_WINDOW_DAYS = 3650

# An array lookup is faster than interval arithmetic, but one bad timestamp can make a grid huge.
_MAX_LISTED_CUTOFFS = 10_000
_WORD_SHIFT = 6
_WORD_BITS = 1 << _WORD_SHIFT
# With more counters than this, an entity's row would be mostly zeros.
_MAX_COUNTERS = 32
# TIMESTAMP_NTZ subtraction uses calendar arithmetic and costs more than this many comparisons.
_MAX_COMPARISONS = 64


class TimeSpan(NamedTuple):
    """The earliest and latest timestamps in a table; both are None if it has no timestamps."""

    first: datetime | None
    last: datetime | None


ALL_TIME = TimeSpan(datetime.min, datetime.max)


def time_range(df: DataFrame, time_col: str) -> DataFrame:
    """Return one row with the min and max of ``time_col`` as ``first_ts`` and ``last_ts``."""
    return df.agg(F.min(time_col).alias("first_ts"), F.max(time_col).alias("last_ts"))


def time_span(df: DataFrame, time_col: str) -> TimeSpan:
    """Collect the earliest and latest values of a timestamp column."""
    return TimeSpan(*time_range(df, time_col).first())


@dataclass(frozen=True)
class WindowBounds:
    """The window ``[C - back_days, C + ahead_days)`` for a cutoff C, filtered by ``where``.

    If ``back_days`` is None, the lookback defaults to the cutoff's feature window.
    """

    back_days: int | None = None
    ahead_days: int = 0
    where: Column | None = None

    def admits(self, in_range: Column) -> Column:
        """Combine the time range predicate with the optional ``where`` filter."""
        return in_range if self.where is None else in_range & self.where


FEATURE_WINDOW = WindowBounds()


class Cutoffs(ABC):
    """A set of cutoffs, each with a trailing feature window and identified by ``keys``."""

    keys: ClassVar[tuple[str, ...]]

    @abstractmethod
    def assign(
        self, df: DataFrame, time_col: str, bounds: WindowBounds = FEATURE_WINDOW
    ) -> DataFrame:
        """Emit each row once per cutoff whose window contains it, adding that cutoff's ``keys``."""

    def occurrences(
        self,
        df: DataFrame,
        time_col: str,
        entity_keys: Sequence[str],
        named_bounds: Mapping[str, WindowBounds],
    ) -> DataFrame:
        """Flag each named window per entity and cutoff: 1 if the entity has a row in it, else 0.

        Entity-cutoff pairs with no rows in any window are omitted.
        """
        tagged_dfs = [
            self.assign(df, time_col, bounds).select(
                *entity_keys, *self.keys, lit(name).alias("_reach")
            )
            for name, bounds in named_bounds.items()
        ]
        flags = [
            bool_or(col("_reach") == name).cast("long").alias(name)
            for name in named_bounds
        ]
        return union_by_name(tagged_dfs).groupBy(*entity_keys, *self.keys).agg(*flags)

    def count_distinct(
        self,
        df: DataFrame,
        time_col: str,
        entity_keys: Sequence[str],
        item_cols: Sequence[str],
        named_bounds: Mapping[str, WindowBounds],
    ) -> DataFrame:
        """Count distinct ``item_cols`` tuples in each window, per cutoff and entity.

        Tuples containing a null are ignored.
        """
        for name in item_cols:
            df = df.where(isnotnull(name))
        items_df = self.occurrences(
            df, time_col, [*entity_keys, *item_cols], named_bounds
        )
        return items_df.groupBy(*self.keys, *entity_keys).agg(
            *[F.sum(c).alias(c) for c in named_bounds]
        )

    def with_first_seen(
        self,
        snapshots_df: DataFrame,
        events_df: DataFrame,
        time_col: str,
        entity_keys: Sequence[str],
    ) -> DataFrame:
        """Add each entity's earliest event time to its snapshots as ``first_seen``.

        An entity only has a snapshot if it has an event before the cutoff. Its earliest event also
        precedes the cutoff, so one minimum per entity applies to all cutoffs without leakage.
        """
        first_seen_df = events_df.groupBy(*entity_keys).agg(
            F.min(time_col).alias(FIRST_SEEN)
        )
        return snapshots_df.join(first_seen_df, list(entity_keys), "left")


@dataclass(frozen=True)
class RollingCutoffs(Cutoffs):
    """A regular grid of ``count`` cutoffs, ``step_days`` apart, starting at ``first``.

    If ``known_by`` names an arrival time column, each cutoff includes only the rows that arrived
    before it, which reproduces what a run at that time would have computed.
    """

    keys: ClassVar[tuple[str, ...]] = (CUTOFF,)

    first: datetime
    count: int = 1
    window_days: int = WindowConfig.window_days
    step_days: int = WindowConfig.step_days
    known_by: str | None = None

    @classmethod
    def within(
        cls,
        span: TimeSpan,
        windows: WindowConfig = WindowConfig(),
        first_cutoff: datetime | None = None,
    ) -> RollingCutoffs:
        """Build the cutoffs, if any, whose feature window and label horizon fit within ``span``.

        Cutoffs use the earliest row's time of day, unless ``first_cutoff`` is given to continue an
        existing grid.
        """
        if span.first is None:
            return cls(first_cutoff or EPOCH, 0, windows.window_days, windows.step_days)
        first_cutoff = first_cutoff or span.first + timedelta(days=windows.window_days)
        usable_duration = (
            span.last - first_cutoff - timedelta(days=windows.horizon_days)
        )
        count = max(usable_duration // timedelta(days=windows.step_days) + 1, 0)
        return cls(first_cutoff, count, windows.window_days, windows.step_days)

    @classmethod
    def of_log(
        cls, lines_df: DataFrame, windows: WindowConfig = WindowConfig()
    ) -> RollingCutoffs:
        """Build the cutoffs that fit the cleaned lines' time span, including cancellations."""
        return cls.within(time_span(lines_df, "invoice_ts"), windows)

    def at(self, index: int) -> datetime:
        """Return the cutoff timestamp at a 0-based index, which may be outside the grid."""
        return self.first + timedelta(days=index * self.step_days)

    def between(self, start: datetime | None, end: datetime | None) -> RollingCutoffs:
        """Return the cutoffs in ``[start, end)``; None leaves that side unbounded."""

        def count_cutoffs_before(ts: datetime) -> int:
            return min(
                max(-((self.first - ts) // timedelta(days=self.step_days)), 0),
                self.count,
            )

        low = count_cutoffs_before(start) if start else 0
        high = count_cutoffs_before(end) if end else self.count
        return replace(self, first=self.at(low), count=max(high - low, 0))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per cutoff with its 1-based ``cutoff_no`` and timestamp."""
        index = col("id")
        return spark.range(self.count, numPartitions=1).select(
            (index + 1).alias("cutoff_no"), self.time_of(index).alias(CUTOFF)
        )

    def time_of(self, index: Column) -> Column:
        """Return the cutoff timestamp at a 0-based index, or null if it is outside the grid."""
        if self.count <= _MAX_LISTED_CUTOFFS:
            return get(self._times(), index.cast("int"))
        cutoff_ts = timestamp_ntz_lit(self.first) + days(
            index.cast("int") * self.step_days
        )
        return when(index.between(0, self.count - 1), cutoff_ts)

    def index_after(self, time_col: str) -> Column:
        """Return the first cutoff index strictly after ``time_col``, ignoring the grid's bounds."""
        return (
            period_index(
                micros_between(timestamp_ntz_lit(self.first), time_col), self.step_days
            )
            + 1
        )

    def assign(
        self, df: DataFrame, time_col: str, bounds: WindowBounds = FEATURE_WINDOW
    ) -> DataFrame:
        low, high = col("_low_0"), col("_high_0")
        indexes = when(bounds.admits(low <= high), sequence(low, high))
        matched_df = self._located(df, time_col, [bounds]).withColumn(
            CUTOFF, explode(indexes)
        )
        return matched_df.withColumn(CUTOFF, self.time_of(col(CUTOFF))).drop(
            "_low_0", "_high_0"
        )

    def occurrences(
        self,
        df: DataFrame,
        time_col: str,
        entity_keys: Sequence[str],
        named_bounds: Mapping[str, WindowBounds],
    ) -> DataFrame:
        """Compute occurrence flags using bitmaps to avoid shuffling a row per entity and cutoff."""
        bitmaps_df = self._bitmaps(df, time_col, entity_keys, named_bounds)
        base_index = shiftleft("_word", _WORD_SHIFT)
        bit_positions = sequence(
            greatest("_from", lit(0)), least("_to", lit(_WORD_BITS - 1))
        )
        flags = [
            bit_get(name, "_bit").cast("long").alias(name) for name in named_bounds
        ]
        return (
            bitmaps_df.withColumn("_bit", explode(bit_positions))
            .select(
                *entity_keys,
                self.time_of(base_index + col("_bit")).alias(CUTOFF),
                *flags,
            )
            .where(reduce(operator.or_, [col(name) == 1 for name in named_bounds]))
        )

    def count_distinct(
        self,
        df: DataFrame,
        time_col: str,
        entity_keys: Sequence[str],
        item_cols: Sequence[str],
        named_bounds: Mapping[str, WindowBounds],
    ) -> DataFrame:
        """Count distinct items; small grids use per-cutoff counters to avoid exploding items."""
        if not 1 < self.count <= _MAX_COUNTERS // len(named_bounds):
            return super().count_distinct(
                df, time_col, entity_keys, item_cols, named_bounds
            )
        for name in item_cols:
            df = df.where(isnotnull(name))
        counters = [
            struct(
                *[F.sum(bit_get(name, lit(index))).alias(name) for name in named_bounds]
            )
            for index in range(self.count)
        ]
        return (
            self._bitmaps(df, time_col, [*entity_keys, *item_cols], named_bounds)
            .groupBy(*entity_keys)
            .agg(array(*counters).alias("_counters"))
            .select(*entity_keys, posexplode("_counters").alias("_index", "_counts"))
            .select(
                self.time_of(col("_index")).alias(CUTOFF), *entity_keys, "_counts.*"
            )
            .where(reduce(operator.or_, [col(name) > 0 for name in named_bounds]))
        )

    def with_first_seen(
        self,
        snapshots_df: DataFrame,
        events_df: DataFrame,
        time_col: str,
        entity_keys: Sequence[str],
    ) -> DataFrame:
        if not self.known_by:
            return super().with_first_seen(
                snapshots_df, events_df, time_col, entity_keys
            )
        # A late-arriving row can move first_seen earlier, so keep one candidate per cutoff.
        known_at = self.time_of(greatest(self.index_after(self.known_by), lit(0)))
        candidates_df = (
            events_df.groupBy(*entity_keys, known_at.alias("known_at"))
            .agg(F.min(time_col).alias("time"))
            .groupBy(*entity_keys)
            .agg(collect_list(struct("time", "known_at")).alias(FIRST_SEEN))
        )
        known_candidates = F.filter(
            FIRST_SEEN, lambda candidate: candidate["known_at"] <= col(CUTOFF)
        )
        joined_df = snapshots_df.join(candidates_df, list(entity_keys), "left")
        return joined_df.withColumn(FIRST_SEEN, array_min(known_candidates)["time"])

    def _bitmaps(
        self,
        df: DataFrame,
        time_col: str,
        entity_keys: Sequence[str],
        named_bounds: Mapping[str, WindowBounds],
    ) -> DataFrame:
        """Build a bitmap of matching cutoffs for each window, per entity and ``_word``.

        All set bits fall within positions ``_from`` through ``_to``.
        """
        ranges = [
            (col(f"_low_{i}"), col(f"_high_{i}")) for i in range(len(named_bounds))
        ]
        lows, highs = zip(*ranges)
        min_index = reduce(least, lows)
        max_index = reduce(greatest, highs)
        word_indexes = sequence(
            shiftright(min_index, _WORD_SHIFT), shiftright(max_index, _WORD_SHIFT)
        )
        base_index = shiftleft("_word", _WORD_SHIFT)
        bitmaps = [
            bit_or(_bits(low - base_index, high - base_index, bounds)).alias(name)
            for (name, bounds), (low, high) in zip(named_bounds.items(), ranges)
        ]
        return (
            self._located(df, time_col, list(named_bounds.values()))
            .withColumn("_word", explode(when(min_index <= max_index, word_indexes)))
            .groupBy(*entity_keys, "_word")
            .agg(
                F.min(min_index - base_index).alias("_from"),
                F.max(max_index - base_index).alias("_to"),
                *bitmaps,
            )
        )

    def _times(self) -> Column:
        first_cutoff = timestamp_ntz_lit(self.first)
        step = days(self.step_days)
        return F.slice(
            sequence(first_cutoff, first_cutoff + step * self.count, step),
            1,
            self.count,
        )

    def _located(
        self, df: DataFrame, time_col: str, all_bounds: Sequence[WindowBounds]
    ) -> DataFrame:
        """Filter rows to the windows' overall time range and add a cutoff index range per window."""
        lookbacks = [
            self.window_days if b.back_days is None else b.back_days for b in all_bounds
        ]
        start = timestamp_ntz_lit(self.first) - days(max(lookbacks))
        end_offset_days = (self.count - 1) * self.step_days + max(
            b.ahead_days for b in all_bounds
        )
        end = timestamp_ntz_lit(self.first) + days(end_offset_days)
        min_index = (
            greatest(self.index_after(self.known_by), lit(0)) if self.known_by else 0
        )

        def find_last_index(offset_days: int) -> Column:
            if 0 < 2 * len(all_bounds) * self.count <= _MAX_COMPARISONS:
                return self._last_by_comparison(time_col, offset_days)
            return period_index(
                col("_offset") + offset_days * MICROS_PER_DAY, self.step_days
            )

        ranges = {}
        for i, (bounds, lookback_days) in enumerate(zip(all_bounds, lookbacks)):
            ranges[f"_low_{i}"] = greatest(
                find_last_index(-bounds.ahead_days) + 1, lit(min_index)
            )
            ranges[f"_high_{i}"] = least(
                find_last_index(lookback_days), lit(self.count - 1)
            )
        return (
            df.where((col(time_col) >= start) & (col(time_col) < end))
            .withColumn(
                "_offset", micros_between(timestamp_ntz_lit(self.first), time_col)
            )
            .withColumns({name: index.cast("int") for name, index in ranges.items()})
            .drop("_offset")
        )

    def _last_by_comparison(self, time_col: str, offset_days: int) -> Column:
        """Binary search for the last cutoff at or before ``time_col`` plus ``offset_days``.

        Return its index, or -1 if there is none.
        """
        first_cutoff = timestamp_ntz_lit(self.first)
        event_ts = col(time_col)

        def binary_search(low: int, high: int) -> Column | int:
            if low == high:
                return low
            mid = (low + high + 1) // 2
            is_at_or_after = event_ts >= first_cutoff + days(
                mid * self.step_days - offset_days
            )
            return when(is_at_or_after, binary_search(mid, high)).otherwise(
                binary_search(low, mid - 1)
            )

        return binary_search(-1, self.count - 1)


def _bits(low: Column, high: Column, bounds: WindowBounds) -> Column:
    """Return a 64-bit mask with bits ``low`` through ``high`` set; either may be out of range.

    The mask is zero for rows that fail the ``bounds`` filter.
    """
    ones, zero = lit(-1).cast("long"), lit(0)
    low_mask = call_function("shiftleft", ones, greatest(low, zero))
    high_mask = call_function(
        "shiftrightunsigned", ones, greatest(_WORD_BITS - 1 - high, zero)
    )
    overlaps = (low < _WORD_BITS) & (high >= 0)
    return when(bounds.admits(overlaps), low_mask.bitwiseAND(high_mask)).otherwise(zero)


@dataclass(frozen=True)
class UnboundedCutoffs(Cutoffs):
    """Cutoffs at ``origin`` plus any whole number of steps, for streams with no fixed time span."""

    keys: ClassVar[tuple[str, ...]] = (CUTOFF,)

    origin: datetime
    windows: WindowConfig = WindowConfig()

    def assign(
        self, df: DataFrame, time_col: str, bounds: WindowBounds = FEATURE_WINDOW
    ) -> DataFrame:
        step_days = self.windows.step_days
        lookback_days = (
            self.windows.window_days if bounds.back_days is None else bounds.back_days
        )
        offset_micros = micros_between(timestamp_ntz_lit(self.origin), time_col)
        low = (
            period_index(offset_micros - bounds.ahead_days * MICROS_PER_DAY, step_days)
            + 1
        )
        high = period_index(offset_micros + lookback_days * MICROS_PER_DAY, step_days)
        indexes = explode(when(bounds.admits(low <= high), sequence(low, high)))
        cutoff_ts = timestamp_ntz_lit(self.origin) + days(
            col(CUTOFF).cast("int") * step_days
        )
        return df.withColumn(CUTOFF, indexes).withColumn(CUTOFF, cutoff_ts)


class CalendarCutoffs(Cutoffs):
    """Cutoffs from a table of ``cutoff_id``, ``cutoff_ts`` and ``window_days``.

    Rows with a null timestamp or an invalid window length are ignored.
    """

    keys: ClassVar[tuple[str, ...]] = ("cutoff_id", CUTOFF)

    def __init__(self, calendar_df: DataFrame) -> None:
        is_valid = isnotnull("cutoff_ts") & col("window_days").between(
            1, MAX_WINDOW_DAYS
        )
        window_length = days(when(is_valid, col("window_days")))
        self.windows = calendar_df.where(is_valid).select(
            "cutoff_id",
            col("cutoff_ts").alias(CUTOFF),
            (col("cutoff_ts") - window_length).alias("window_start"),
        )

    def assign(
        self, df: DataFrame, time_col: str, bounds: WindowBounds = FEATURE_WINDOW
    ) -> DataFrame:
        return self._matched(df, time_col, {"_reached": bounds}).drop("_reached")

    def occurrences(
        self,
        df: DataFrame,
        time_col: str,
        entity_keys: Sequence[str],
        named_bounds: Mapping[str, WindowBounds],
    ) -> DataFrame:
        flags = [bool_or(name).cast("long").alias(name) for name in named_bounds]
        return (
            self._matched(df, time_col, named_bounds)
            .groupBy(*entity_keys, *self.keys)
            .agg(*flags)
        )

    def _matched(
        self, df: DataFrame, time_col: str, named_bounds: Mapping[str, WindowBounds]
    ) -> DataFrame:
        """Join each row to every cutoff with a window that contains it, adding a flag per window."""

        def to_week_index(ts: Column | str) -> Column:
            return period_index(epoch_micros(ts), 7)

        starts, ends, flags = [], [], {}
        for name, bounds in named_bounds.items():
            use_feature_window = bounds.back_days is None
            start = (
                col("window_start")
                if use_feature_window
                else col(CUTOFF) - days(bounds.back_days)
            )
            end = col(CUTOFF) + days(bounds.ahead_days)
            flags[name] = bounds.admits(
                (col(time_col) >= start) & (col(time_col) < end)
            )
            starts.append(start)
            ends.append(end)
        week_indexes = sequence(
            to_week_index(reduce(least, starts)), to_week_index(reduce(greatest, ends))
        )
        cutoff_weeks_df = self.windows.withColumn("_week", explode(week_indexes))
        return (
            df.withColumn("_week", to_week_index(time_col))
            .join(broadcast_if_small(cutoff_weeks_df), "_week")
            .withColumns(flags)
            .where(reduce(operator.or_, map(col, flags)))
            .drop("_week", "window_start")
        )
