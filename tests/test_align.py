"""Tests for aligning and joining sources."""

from sensorgrid.operators.align import (
    align_sources,
    crop_sources_to_common_window,
    fill_from_backup,
    join_optional_source,
    union_by_name,
)
from sensorgrid.operators.resample import densify
from tests.support.compare import after, create_df, rows


def series(spark, column, **points_by_room):
    values = [
        (room, after(minute), value)
        for room, points in points_by_room.items()
        for minute, value in points.items()
    ]
    return create_df(spark, f"room string, ts timestamp_ntz, {column} int", values)


def test_aligns_sources_on_intersection_or_union_of_timestamps(spark):
    dfs = [series(spark, "x", a={0: 1, 10: 2}), series(spark, "y", a={10: 3, 20: None})]
    assert rows(align_sources(dfs)) == [("a", after(10), 2, 3)]
    assert [row[2:] for row in rows(densify(union_by_name(dfs), overlay=True))] == [
        (1, None),
        (2, 3),
        (None, None),
    ]


def test_optional_source_filters_only_rooms_it_covers(spark):
    required_df = series(spark, "x", a={0: 1, 10: 2, 20: 3}, b={0: 4, 10: 5})
    joined_df = join_optional_source(
        required_df, series(spark, "fan", a={10: 9, 20: None})
    )
    assert rows(joined_df, "room", "x", "fan") == [
        ("a", 2, 9),
        ("a", 3, None),
        ("b", 4, None),
        ("b", 5, None),
    ]


def test_crops_site_sources_to_common_window(spark):
    indoor_df = series(
        spark, "x", a={0: 1, 10: 2, 20: 3, 30: 4}, b={10: 5, 30: 6}
    ).selectExpr("*", "'s' AS site")
    weather_df = series(spark, "y", s={0: 7, 20: 8}).withColumnRenamed("room", "site")
    cropped_indoor_df, cropped_weather_df = crop_sources_to_common_window(
        [indoor_df, weather_df]
    )
    assert rows(cropped_indoor_df, "x") == [(2,), (3,), (5,)]
    assert rows(cropped_weather_df, "y") == [(8,)]


def test_backup_fills_gaps_without_overriding_primary(spark):
    primary_df = series(spark, "x", a={0: 1, 10: None, 30: None})
    backup_df = series(spark, "y", a={0: 7, 10: 8, 20: 9})
    filled = [
        row[2:] for row in rows(fill_from_backup(primary_df, backup_df, {"x": "y"}))
    ]
    assert filled == [(1, "primary"), (8, "backup"), (9, "backup"), (None, "none")]
