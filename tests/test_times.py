from datetime import date, datetime

from lanewise.operators import timekeys, trends
from tests.support import feed, make_reading, rows_of


def test_clock_times_decode_to_string_or_null_if_invalid(spark):
    expected = {0: "00:00:00", 500: "00:05:00", 93015: "09:30:15", 235959: "23:59:59"}
    expected |= dict.fromkeys([240000, 126000, 1234567, 60, -5, None])
    readings = feed(
        spark, *(make_reading(time=hhmmss, start_time=hhmmss) for hhmmss in expected)
    )
    assert (
        dict(rows_of(timekeys.decode_clock_times(readings), "time", "start_clock"))
        == expected
    )


def test_february_29_is_valid_only_in_leap_years(spark):
    readings = feed(spark, make_reading(month=2, day=29))
    assert timekeys.day_bucket(readings, 2022).first().reading_date is None
    assert timekeys.day_bucket(readings, 2024).first().reading_date == date(2024, 2, 29)


def test_hour_bucket_preserves_hour_skipped_by_dst(spark):
    bucketed_df = timekeys.hour_bucket(feed(spark, make_reading("2022-03-13 02:30:00")))
    assert bucketed_df.first().hour_start == datetime(2022, 3, 13, 2)


def test_trends_are_means_of_detector_sums_in_time_order(spark):
    readings = feed(
        spark,
        make_reading("2022-12-05 07:00", detector_id="A", lane_count=10),
        make_reading("2022-12-05 07:30", detector_id="A", lane_count=20),
        make_reading("2022-12-05 08:00", detector_id="A", lane_count=4),
        make_reading("2022-12-05 07:00", detector_id="B", lane_count=6),
        make_reading("2022-12-05 07:00", detector_id="C", lane_count=None),
        make_reading("2022-11-10 00:05", detector_id="B", lane_count=8),
    )
    daily_trends = trends.daily_traffic_trends(readings, 2023, kinds=["count"])
    assert rows_of(daily_trends) == [(date(2023, 11, 10), 8), (date(2023, 12, 5), 20)]
    assert trends.hourly_volume_trend(readings, 2023).collect() == [
        (datetime(2023, 11, 10, 0), 8),
        (datetime(2023, 12, 5, 7), 18),
        (datetime(2023, 12, 5, 8), 4),
    ]


def test_sort_by_time_puts_nulls_last(spark):
    readings = feed(
        spark,
        make_reading(month=None),
        make_reading("2022-12-01"),
        make_reading("2022-11-10"),
    )
    sorted_df = timekeys.sort_by_time(timekeys.month_day_key(readings), "month_day")
    assert [row.month_day for row in sorted_df.collect()] == [1110, 1201, None]
