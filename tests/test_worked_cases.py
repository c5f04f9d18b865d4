"""Small boundary-case tests for each report, with hand-calculated expected values."""

import math
import random
from datetime import date
from decimal import Decimal

from pytest import approx

from hazeline.alerts.recovery import find_recoveries
from hazeline.alerts.rules import sweep_thresholds
from hazeline.geo.maps import interpolate_grid
from hazeline.geo.neighbours import compute_lead_lag
from hazeline.ingest import audits
from hazeline.quality import faults
from hazeline.reports import exposure, rankings, smoothing, trends
from hazeline.sources.dataset import RESPONSE_LOG_SCHEMA
from tests.rows import alerts, at, cities, make_df, messages, readings, values


def series(measure, points, **extra_fields):
    return [
        {"ts": at(hours=hour), measure: value, **extra_fields} for hour, value in points
    ]


def daily_pm25_series(levels, **extra_fields):
    return series(
        "pm25", [(24 * day, level) for day, level in enumerate(levels)], **extra_fields
    )


def march_date(day):
    return date(2024, 3, day)


def test_trailing_day_excludes_window_start_and_includes_duplicates(spark):
    readings_df = readings(
        spark,
        *series("pm25", [(1, 90), (2, 5), (2, 10), (3, -1), (25, 90.01), (26, 1)])
    )
    assert values(
        smoothing.trailing_day(readings_df), "samples", "max_24h", "over_limit"
    ) == [
        (1, 90, True),
        (3, 90, False),
        (3, 90, False),
        (3, Decimal("90.01"), True),
        (2, Decimal("90.01"), True),
    ]


def test_episode_spans_midnight_and_invalid_values_but_ends_at_limit_or_long_gap(spark):
    points = [
        (23, 70),
        (24, -9999),
        (25, 70),
        (27.5, 70.01),
        (28, 99),
        (28, 35),
        (29, 36),
    ]
    result_df = exposure.episodes(readings(spark, *series("pm25", points)))
    assert values(
        result_df, "started", "ended", "readings", "peak_ts", "worst_level"
    ) == [
        (at(hours=23), at(hours=25), 2, at(hours=23), "WARNING"),
        (at(hours=27.5), at(hours=27.5), 1, at(hours=27.5), "CRITICAL"),
        (at(hours=29), at(hours=29), 1, at(hours=29), "WARNING"),
    ]


def test_recovery_is_strictly_after_alert_and_threshold_is_inclusive(spark):
    readings_df = readings(
        spark, *series("pm25", [(0, 1), (1, -1), (2, None), (3, 35), (3, 90), (80, 0)])
    )
    alerts_df = alerts(
        spark, {}, {"threshold": 34.99}, {"ts": at(hours=80)}, {"pollutant": "PM25"}
    )
    result_df = find_recoveries(alerts_df, readings_df)
    assert values(result_df, "recovery_seconds", "still_active") == [
        (3 * 3600, False),
        (80 * 3600, False),
        (None, True),
    ]


def test_exposure_is_capped_split_at_midnight_and_ends_at_last_reading(spark):
    readings_df = readings(
        spark, *series("aqi", [(22, 5), (22, 1), (23.5, 2), (30, 9), (30.5, 4)])
    )
    assert values(
        exposure.time_per_category(readings_df),
        "utc_day",
        "aqi_label",
        "held_seconds",
        "day_share",
    ) == [
        (march_date(4), "Fair", 1800, 0.25),
        (march_date(4), "Good", 5400, 0.75),
        (march_date(5), "Fair", 5400, 0.75),
        (march_date(5), "Unknown", 1800, 0.25),
    ]


def test_ozone_window_requires_six_hours_and_may_end_on_day_without_readings(spark):
    points = [(17, 80), *((hour, 10) for hour in range(19, 24)), (23, 30), (18, 10)]
    result_df = exposure.compute_daily_peak_ozone(
        readings(spark, *series("o3", points))
    )
    assert values(result_df, "utc_day", "valid_spans", "max_8h_o3") == [
        (march_date(4), 2, approx(130 / 6)),
        (march_date(5), 2, approx(150 / 7)),
    ]


def test_stuck_run_requires_four_deduplicated_non_null_readings(spark):
    points = [
        (0, -5),
        (1, -5),
        (2, 8),
        (2, -5),
        (99, -5),
        (100, 7),
        (101, 7),
        (102, 7),
        (102, 7),
    ]
    readings_df = readings(
        spark, *series("pm25", points + [(hour, None) for hour in range(103, 108)])
    )
    assert values(
        faults.stuck_runs(readings_df), "started", "ended", "readings", "pm25"
    ) == [(at(), at(hours=99), 4, -5)]


def test_spike_must_exceed_six_median_absolute_deviations(spark):
    points = list(enumerate([9] * 5 + [11] * 5 + [16, 3.99]))
    readings_df = readings(
        spark, *series("pm25", points), *series("pm25", points[1:], city_id=2)
    )
    assert values(
        faults.detect_spikes(readings_df), "record_id", "day_median", "day_mad", "score"
    ) == [(12, 10, 1, approx(-6.01))]


def test_interpolation_fills_six_hour_gap_but_not_seven_hour_gap(spark):
    result_df = faults.interpolate_hourly_gaps(
        readings(spark, *series("pm25", [(20, 5), (20.5, 15), (27, 80), (35, 1)]))
    )
    filled = [(0, 10 * step, True) for step in range(2, 8)]
    assert values(result_df, "readings", "pm25", "filled") == [
        (2, 10, False),
        *filled,
        (1, 80, False),
        (1, 1, False),
    ]


def test_day_at_limit_or_without_values_breaks_exceedance_streak(spark):
    result_df = exposure.count_exceedance_days(
        readings(spark, *daily_pm25_series([36, 35, 36, 36, None, 36, 36]))
    )
    assert values(
        result_df, "days_measured", "days_over", "longest_streak", "streak_start"
    ) == [(6, 5, 2, march_date(6))]


def test_level_shift_requires_three_days_on_each_side(spark):
    readings_df = readings(
        spark,
        *daily_pm25_series([10] * 8 + [40] * 2),
        *daily_pm25_series([7] * 10, city_id=2),
        *daily_pm25_series([1] * 9, city_id=3)
    )
    assert values(
        trends.detect_level_shifts(readings_df),
        "shift_day",
        "mean_before",
        "mean_after",
        "explained",
    ) == [
        (march_date(11), 10, 30, approx(1 - 600 / 1440)),
        (march_date(7), 7, 7, None),
    ]


def test_linear_trend_regresses_on_calendar_days(spark):
    gapped_rows = daily_pm25_series([3, 5, None, 9, 11, 13, 15, 17], city_id=2)
    constant_rows = daily_pm25_series([4] * 7, city_id=3)
    readings_df = readings(
        spark,
        *daily_pm25_series([0, 0, 0, 0, 0, 0, 28]),
        *gapped_rows,
        *constant_rows,
        *daily_pm25_series([1] * 6, city_id=4)
    )
    assert values(
        trends.fit_linear_trends(readings_df),
        "slope_per_day",
        "start_level",
        "slope_error",
        "r_squared",
    ) == [
        approx((3, -5, math.sqrt(3), 0.375)),
        approx((2, 3, 0, 1), abs=1e-6),
        approx((0, 4, 0, None)),
    ]


def test_disparity_weights_cities_equally_and_breaks_ties_by_id(spark):
    readings_df = readings(
        spark,
        *(
            {"city_id": city_id, "pm25": level}
            for city_id, level in enumerate([10, 10, 40, 0], 1)
        )
    )
    result_df = rankings.compute_disparity(
        readings_df, cities(spark, *[{"country": "AA"}] * 3, {})
    )
    assert values(
        result_df, "country", "mean_level", "gini", "best_city_id", "worst_city_id"
    ) == [
        (None, 0, None, 4, 4),
        ("AA", 20, approx(1 / 3), 1, 3),
    ]


def test_weekly_ranking_allows_ties_and_compares_with_previous_calendar_week(spark):
    city_1_rows = series("pm25", [(-1, 10), (0, 20), (1, 20.01)])
    city_2_rows = series("pm25", [(-169, 5), (167, 20.01)], city_id=2)
    readings_df = readings(spark, *city_1_rows, *city_2_rows, {"city_id": 3, "pm25": 1})
    result_df = rankings.rank_cities_weekly(
        readings_df, cities(spark, {}, {}, {})
    ).filter("week_start = '2024-03-04'")
    expected = [(1, 1, Decimal("10.01")), (1, None, None), (3, None, None)]
    assert values(result_df, "place", "previous_place", "mean_change") == expected


def test_threshold_sweep_uses_strict_comparison_and_counts_null_city_readings(spark):
    readings_df = readings(
        spark,
        *series("pm25", [(0, 10), (24, 10.01)]),
        {"city_id": None, "pm25": 4000.01}
    )
    result_df = sweep_thresholds(readings_df).filter(
        "pollutant = 'pm25' and threshold in (5, 10, 2000)"
    )
    expected = [(3, 2, 1, 2), (2, 1, 1, 1), (1, 1, 0, 0)]
    assert (
        values(result_df, "alerts", "critical_alerts", "cities", "city_days")
        == expected
    )


def test_ten_minute_lag_is_not_late_and_duplicate_is_not_out_of_order(spark):
    messages_df = messages(
        spark,
        *({"timestamp": at(seconds=-lag)} for lag in (600, 600, 600.5, 0, -1, 30))
    )
    result_df = audits.lag_per_city(messages_df)
    assert values(
        result_df, "late", "early", "out_of_order", "median_lag", "max_lag"
    ) == [(1, 1, 2, 315, 600.5)]


def test_outage_requires_three_distinct_failed_polls(spark):
    statuses = [500, 500, 399, 400, None, 429, 200, 503, 503, 503]
    polls = [
        {"poll_id": n, "city_id": 1, "polled_at": at(days=n), "http_status": s}
        for n, s in enumerate(statuses)
    ]
    result_df = audits.find_outages(
        make_df(spark, RESPONSE_LOG_SCHEMA, [polls[0], *polls])
    )
    assert values(
        result_df, "first_poll_id", "ended", "timeouts", "rate_limited", "recovered_at"
    ) == [
        (3, at(days=5), 1, 1, at(days=6)),
        (7, at(days=9), 0, 0, None),
    ]


def test_lead_lag_detects_shifted_series_with_minimum_overlap(spark):
    levels = random.Random(1).sample(range(100), 48)
    lagged_rows = series("pm25", enumerate(levels, 2), city_id=2)
    constant_rows = series("pm25", enumerate([7] * 60), city_id=3)
    readings_df = readings(
        spark, *series("pm25", enumerate(levels)), *lagged_rows, *constant_rows
    )
    result_df = compute_lead_lag(
        readings_df, cities(spark, *[{"latitude": 0, "longitude": 0}] * 3)
    )
    assert values(result_df, *result_df.columns) == [
        (1, 2, 2, approx(1), 48),
        (2, 1, -2, approx(1), 48),
    ]


def test_grid_interpolation_wraps_at_antimeridian_and_clamps_min_distance_to_one_km(
    spark,
):
    cities_df = cities(
        spark, {"latitude": 0, "longitude": 180}, {"latitude": 0, "longitude": 179.9}
    )
    readings_df = readings(
        spark, *series("pm25", [(0, 99), (1, 10), (2, -1)]), {"city_id": 2, "pm25": 50}
    )
    grid_step_km = math.radians(0.1) * 6371
    assert values(
        interpolate_grid(readings_df, cities_df).filter("lat_tenths = 0"),
        "lon_tenths",
        "pm25_estimate",
    ) == [
        (-1800, approx((10 * grid_step_km**2 + 50) / (grid_step_km**2 + 1))),
        (-1799, approx(18)),
        (-1798, approx(10)),
        (1797, approx(50)),
        (1798, approx(42)),
        (1799, approx((50 * grid_step_km**2 + 10) / (grid_step_km**2 + 1))),
    ]
