from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from cutline.config import WindowConfig
from cutline.features.customer import customer_features, rfm_features
from cutline.features.dense import dense_rfm_features
from cutline.operators.cutoffs import (
    CUTOFF,
    FEATURE_WINDOW,
    CalendarCutoffs,
    UnboundedCutoffs,
    WindowBounds,
    RollingCutoffs,
    TimeSpan,
)
from cutline.queries.dataset import Dataset
from cutline.sources.schemas import CUTOFF_CALENDAR
from tests.builders import at, day, frame
from tests.compare import assert_same_rows, collect_sorted_tuples


def list_cutoff_times(cutoffs):
    return [cutoffs.at(index) for index in range(cutoffs.count)]


def to_calendar_cutoffs(spark, cutoffs):
    rows = [
        (cutoff_id, ts, cutoffs.window_days)
        for cutoff_id, ts in enumerate(list_cutoff_times(cutoffs))
    ]
    return CalendarCutoffs(frame(spark, CUTOFF_CALENDAR, rows))


def test_grid_upper_bound_is_inclusive():
    half_year = TimeSpan(at("2023-01-01"), at("2023-06-30"))
    assert list_cutoff_times(RollingCutoffs.within(half_year)) == [
        day(90),
        day(120),
        day(150),
    ]
    cutoff_times = list_cutoff_times(
        RollingCutoffs.within(half_year, WindowConfig(30, 30, 15))
    )
    assert (len(cutoff_times), cutoff_times[0], cutoff_times[-1]) == (
        9,
        at("2023-01-31"),
        at("2023-05-31"),
    )


def test_grid_preserves_time_of_day_and_can_be_empty():
    assert list_cutoff_times(
        RollingCutoffs.within(TimeSpan(day(0.25), day(120.25)))
    ) == [day(90.25)]
    assert RollingCutoffs.within(TimeSpan(day(0), day(120, -1))).count == 0
    assert RollingCutoffs.within(TimeSpan(None, None)).count == 0


def test_grid_range_is_half_open():
    grid = RollingCutoffs(day(0), count=5)
    assert list_cutoff_times(grid.between(day(30), day(90))) == [day(30), day(60)]
    assert list_cutoff_times(grid.between(day(30, 1), day(90, 1))) == [day(60), day(90)]
    assert list_cutoff_times(grid.between(None, day(999))) == list_cutoff_times(grid)
    assert grid.between(day(90), day(30)).count == 0


def test_unbounded_grid_includes_cutoffs_before_origin(spark):
    df = frame(spark, "key long, time timestamp_ntz", [(1, day(-31)), (1, day(-30))])
    occurrences_df = UnboundedCutoffs(day(0)).occurrences(
        df, "time", ["key"], {"is_active": FEATURE_WINDOW}
    )
    assert collect_sorted_tuples(occurrences_df) == [
        (1, day(offset), 1) for offset in (-30, 0, 30, 60)
    ]


def test_daily_grid_supports_max_date(spark):
    end = at("9999-12-31")
    grid = RollingCutoffs.within(TimeSpan(day(0), end), WindowConfig(2, 0, 1))
    df = frame(spark, "time timestamp_ntz", [(day(0),), (at("9999-12-30"),), (end,)])
    assert collect_sorted_tuples(grid.assign(df, "time"), CUTOFF) == [(day(2),), (end,)]


@pytest.mark.parametrize("count", [1, 16, 17])
def test_short_and_long_grids_match_calendar_at_window_boundaries(spark, count):
    grid = RollingCutoffs(day(60.1), count, window_days=5, step_days=2)
    timestamps = [
        grid.first + timedelta(n, microseconds=m)
        for n in range(-9, 40)
        for m in (-1, 0)
    ]
    df = frame(spark, "key long, time timestamp_ntz", enumerate([None, *timestamps]))
    args = df, "time", ["key"], {"behind": FEATURE_WINDOW, "ahead": WindowBounds(0, 7)}
    expected_df = to_calendar_cutoffs(spark, grid).occurrences(*args).drop("cutoff_id")
    assert_same_rows(grid.occurrences(*args), expected_df)


def test_windows_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        WindowConfig(step_days=0)


@pytest.mark.parametrize(
    ("window", "step", "ahead"), [(90, 30, 0), (10, 7, 4), (3, 10, 0)]
)
def test_assigns_rows_to_cutoffs_whose_windows_contain_them(spark, window, step, ahead):
    grid = RollingCutoffs(day(20), 6, window, step)
    timestamps = [
        day(offset, micros) for offset in range(-80, 190) for micros in (-1, 0)
    ]
    df = frame(spark, "time timestamp_ntz", [(ts,) for ts in [*timestamps, None]])
    expected = [
        (ts, cutoff)
        for ts in timestamps
        for cutoff in list_cutoff_times(grid)
        if cutoff - timedelta(window) <= ts < cutoff + timedelta(ahead)
    ]
    for cutoffs in (grid, to_calendar_cutoffs(spark, grid)):
        assigned_df = cutoffs.assign(df, "time", WindowBounds(ahead_days=ahead))
        assert collect_sorted_tuples(assigned_df, "time", CUTOFF) == expected


def test_occurrences_across_bitmap_words(spark):
    grid = RollingCutoffs(day(0), count=200, window_days=70, step_days=1)
    day_offsets = [-71, -70, 0, 62, 63, 64, 127, 128, 199, 202]
    df = frame(spark, "n long, time timestamp_ntz", [(n, day(n)) for n in day_offsets])
    window_bounds = {
        "own": FEATURE_WINDOW,
        "old": WindowBounds(72, -69),
        "odd": WindowBounds(0, 4, col("n") % 2 == 1),
    }
    expected_flags = [
        (
            n,
            day(c),
            int(c - 70 <= n < c),
            int(c - 72 <= n < c - 69),
            int(c <= n < c + 4 and n % 2),
        )
        for n in day_offsets
        for c in range(200)
    ]
    for cutoffs in (grid, to_calendar_cutoffs(spark, grid)):
        actual = collect_sorted_tuples(
            cutoffs.occurrences(df, "time", ["n"], window_bounds),
            "n",
            CUTOFF,
            *window_bounds
        )
        assert actual == [row for row in expected_flags if any(row[2:])]


@pytest.mark.parametrize(
    "windows", [WindowConfig(200, 0, 2), WindowConfig(5, 0, 7)], ids=repr
)
def test_grid_matches_calendar_across_multiple_bitmap_words(
    spark, awkward_dir, windows
):
    lines_df = Dataset(spark, awkward_dir).lines()
    grid = RollingCutoffs.of_log(lines_df, windows)
    assert grid.count > 64
    expected_df = customer_features(lines_df, to_calendar_cutoffs(spark, grid)).drop(
        "cutoff_id"
    )
    assert_same_rows(customer_features(lines_df, grid), expected_df)


def test_dense_rfm_matches_standard_rfm(spark, awkward_dir):
    lines_df = Dataset(spark, awkward_dir).lines()
    grid = RollingCutoffs.of_log(lines_df, WindowConfig(21, 30, 3)).between(
        day(200), day(400)
    )
    assert_same_rows(dense_rfm_features(lines_df, grid), rfm_features(lines_df, grid))
    with pytest.raises(ValueError, match="whole steps"):
        dense_rfm_features(lines_df, replace(grid, window_days=20))


def test_known_by_excludes_late_arriving_rows(spark, awkward_dir):
    lines_df, grid = Dataset(spark, awkward_dir).lines_and_grid()
    cutoff = lit(grid.at(4).isoformat()).cast("timestamp_ntz")
    replayed_df = customer_features(lines_df, replace(grid, known_by="loaded_ts"))
    available_df = lines_df.where(col("loaded_ts") < cutoff)
    expected_df = customer_features(available_df, RollingCutoffs(grid.at(4)))
    assert_same_rows(replayed_df.where(col(CUTOFF) == cutoff), expected_df)
