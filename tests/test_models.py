"""Tests for models and sketches: held-out accuracy, error bounds, and ground-truth recovery on synthetic data."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazeline.alerts.queries import approx_alerting_cities
from hazeline.models import (
    anomalies,
    apportionment,
    clustering,
    forecasting,
    imputation,
    influences,
    queries,
)
from hazeline.models.common import NotConverged
from hazeline.reports.queries import approx_country_percentiles
from hazeline.schema import POLLUTANTS
from tests.comparison import assert_matches_definition, assert_same_table
from tests.rows import START, at, cities, make_df, readings, values


def to_pandas(df) -> pd.DataFrame:
    double_cols = {
        name: F.col(name).cast("double")
        for name, dtype in df.dtypes
        if dtype.startswith("decimal")
    }
    pdf = df.withColumns(double_cols).toArrow().to_pandas()
    return pdf.assign(
        **{
            name: pdf[name].dt.tz_convert("UTC")
            for name in pdf.select_dtypes("datetimetz")
        }
    )


def triple_pm25_from(history_df, cutoff):
    return history_df.withColumn(
        "pm25",
        F.when(F.col("ts") >= cutoff, F.col("pm25") * 3).otherwise(F.col("pm25")),
    )


def test_forecast_beats_previous_day_baseline(spark, sample):
    forecasts_df = queries.forecast_pm25(spark, sample.folder)
    assert_matches_definition(
        forecasts_df.drop("forecast"), "forecast_cases", sample.folder
    )
    errors = forecasting.report_errors(forecasts_df)
    assert errors["forecast"] <= 0.8 * errors["baseline"]
    assert to_pandas(forecasts_df).forecast.between(0, 1e7).all()


def test_forecast_has_no_leakage_from_target_day_or_later(sample):
    cutoff = datetime(2024, 3, 11, tzinfo=timezone.utc)
    first_day_filter = F.col("hour_start") < cutoff + timedelta(days=1)
    original, perturbed = (
        forecasting.forecast_next_day(history_df)
        .where(first_day_filter)
        .drop("actual")
        .toArrow()
        for history_df in (sample.readings, triple_pm25_from(sample.readings, cutoff))
    )
    assert original.num_rows
    assert_same_table(perturbed, original)


def test_risk_model_meets_auc_target_and_is_calibrated(spark, sample):
    risks_df = queries.alert_risk(spark, sample.folder)
    assert_matches_definition(risks_df.drop("risk"), "risk_cases", sample.folder)
    cases = to_pandas(risks_df)
    positives = cases.exceeded.sum()
    negatives = (~cases.exceeded).sum()
    area_under_curve = (
        cases.risk.rank()[cases.exceeded].mean() - (positives + 1) / 2
    ) / negatives
    assert area_under_curve >= 0.8
    assert cases.risk.mean() == pytest.approx(cases.exceeded.mean(), abs=0.02)


def test_risk_model_has_no_leakage_from_later_hours(sample):
    cutoff = datetime(2024, 3, 11, 1, tzinfo=timezone.utc)
    original, perturbed = (
        forecasting.predict_exceedance_risk(history_df)
        .where(F.col("hour_start") < cutoff)
        .select("city_id", "risk")
        .toArrow()
        for history_df in (sample.readings, triple_pm25_from(sample.readings, cutoff))
    )
    assert original.num_rows
    assert_same_table(perturbed, original)


def test_imputed_aqi_is_accurate_on_held_out_days(spark, sample):
    predictions_df = queries.impute_aqi(spark, sample.folder)
    assert_matches_definition(
        predictions_df.drop("predicted_aqi"), "imputation_cases", sample.folder
    )
    result = to_pandas(predictions_df)
    abs_error = (result.predicted_aqi - result.aqi)[result.usage == "test"].abs()
    assert result.predicted_aqi.between(1, 5).all()
    assert (abs_error == 0).mean() >= 0.8 and (abs_error <= 1).mean() >= 0.97


def test_imputed_aqi_is_independent_of_partitioning(sample):
    history_df = replace(
        sample, folder=sample.folder.replace("sf0.01", "sf0.1")
    ).readings
    original_df, repartitioned_df = (
        imputation.predict_aqi(df) for df in (history_df, history_df.repartition(7))
    )
    assert original_df.exceptAll(repartitioned_df).isEmpty()


def test_aqi_model_trains_on_partitions_of_bounded_size(sample, configure, monkeypatch):
    configure({"spark.hazeline.taskRows": "8000"})
    original_fit = imputation.DecisionTreeClassifier.fit
    partition_sizes = []

    def fit_spy(classifier, df):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(classifier, df)

    monkeypatch.setattr(imputation.DecisionTreeClassifier, "fit", fit_spy)
    imputation.predict_aqi(sample.readings)
    assert max(partition_sizes) <= 8000 < sum(partition_sizes)


def test_clusters_are_compact_converged_and_independent_of_partitioning(spark, sample):
    clusters_df = queries.cluster_cities(spark, sample.folder)
    assert_same_table(
        clustering.city_clusters(sample.readings.repartition(7)).toArrow(),
        clusters_df.toArrow(),
    )
    history = to_pandas(sample.readings).set_index("city_id")[list(POLLUTANTS)]
    features = np.log1p(history[history >= 0]).groupby("city_id").mean().dropna()
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    result = to_pandas(clusters_df).sort_values("city_id")
    centroids = np.array(
        [points[result.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert result.city_id.tolist() == features.index.tolist()
    assert result.cluster_id.tolist() == distances.argmin(axis=1).tolist()
    assert result.distance.tolist() == pytest.approx(distances.min(axis=1), abs=1e-8)
    assert (result.distance**2).sum() <= 0.45 * (points**2).sum()


def test_rare_city_profile_gets_own_cluster(spark):
    profile_expr = "if(id < 20, 4, id % 4)"
    pollutant_exprs = (
        f"if({profile_expr} = {axis}, 900, 10) + pmod(hash(id, {axis}), 50) / 1000"
        for axis in range(5)
    )
    history_df = (
        spark.range(50_000)
        .selectExpr("id", *pollutant_exprs, "1")
        .toDF("city_id", *POLLUTANTS)
    )
    cluster_sizes_df = (
        clustering.city_clusters(history_df).groupBy("cluster_id").count()
    )
    assert sorted(values(cluster_sizes_df, "count")) == [20] + [12_495] * 4


@pytest.mark.parametrize(
    ("module", "query"),
    [
        (clustering, queries.cluster_cities),
        (apportionment, queries.source_apportionment),
    ],
)
def test_fit_raises_when_not_converged(spark, sample, monkeypatch, module, query):
    monkeypatch.setattr(module, "_MOST_STEPS", 1)
    with pytest.raises(NotConverged):
        query(spark, sample.folder)


def test_handles_fewer_distinct_profiles_than_clusters(spark):
    history_df = readings(
        spark,
        *(
            {"city_id": city, **dict.fromkeys(POLLUTANTS, 5), "co": city % 2}
            for city in range(6)
        ),
    )
    result = to_pandas(clustering.city_clusters(history_df))
    assert result.cluster_id.nunique() == 2 and result.distance.max() < 1e-9


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_anomaly_scores_match_squared_mahalanobis_distance(spark, tables, request):
    dataset = request.getfixturevalue(tables)
    history = to_pandas(dataset.readings).set_index(["city_id", "record_id"])[
        list(POLLUTANTS)
    ]
    expected = {}
    for _, log_values in np.log1p(history[history >= 0].dropna()).groupby("city_id"):
        if len(log_values) >= 100 and (log_values.nunique() > 1).all():
            deviations = log_values - log_values.mean()
            scores = (
                deviations.to_numpy() @ np.linalg.inv(log_values.cov()) * deviations
            ).sum(axis=1)
            expected |= scores[scores > 30].droplevel("city_id").to_dict()
    result_df = queries.unusual_mixtures(spark, dataset.folder).select(
        "record_id", "score"
    )
    assert expected and dict(result_df.collect()) == pytest.approx(expected)


def test_anomaly_detection_skips_cities_with_collinear_pollutants(sample):
    assert anomalies.detect_anomalies(
        sample.readings.withColumn("pm10", F.col("pm25"))
    ).isEmpty()


def test_apportionment_recovers_synthetic_sources(spark):
    profiles = {
        "dust": [5, 40, 0, 0, 0, 0],
        "industry": [4, 5, 50, 2, 0, 30],
        "traffic": [5, 6, 100, 50, 0, 0],
    }
    rng = np.random.default_rng(0)
    strengths = rng.gamma(0.4, 3, (6, 40, 3))
    history = [
        {
            "city_id": city + 1,
            "ts": at(days=day),
            **dict(zip(POLLUTANTS, weights @ [*profiles.values()], strict=True)),
        }
        for city, daily_strengths in enumerate(strengths)
        for day, weights in enumerate(daily_strengths)
    ]
    history = [
        row | {"co": None, "pm25": -9999} if row["city_id"] == 6 else row
        for row in history
    ]
    history.append({"city_id": 7, "pm25": 5})
    contributions_df = apportionment.estimate_source_contributions(
        readings(spark, *history), cities(spark, *[{}] * 8), sources=3
    )
    assert values(contributions_df.where("city_id > 6"), "city_id", "reason") == [
        (7, "too_few_pollutants")
    ]
    result = to_pandas(contributions_df.where("reason is null")).sort_values(
        ["city_id", "source"]
    )
    expected = strengths.mean(axis=1)[:, :, None] * [*profiles.values()]
    assert result.source.tolist() == [*profiles] * 6
    assert result[list(POLLUTANTS)].to_numpy() == pytest.approx(
        expected.reshape(-1, 6), rel=0.05, abs=0.5
    )


def test_apportionment_fits_realistic_data_with_few_sources(spark, sample):
    result = to_pandas(queries.source_apportionment(spark, sample.folder))
    assert (
        result.city_id.nunique()
        == sample.cities.join(sample.readings, "city_id", "left_semi").count()
    )
    result = result[result.reason.isna()]
    assert result.groupby("city_id").share.sum().tolist() == pytest.approx(
        [1] * result.city_id.nunique()
    )
    assert result.misfit.mean() < 0.15


def test_factor_effects_match_least_squares_fit(spark):
    rng = np.random.default_rng(0)
    wind, noise, cars = rng.normal(size=(3, 300))
    cars += 0.5 * wind
    pm25 = np.expm1(3 - 0.4 * wind + 0.2 * cars + 0.1 * noise).round(2)
    first_hour = int(START.timestamp()) // 3600
    factor_rows = [
        {"city_id": 1, "hour": first_hour + h, "cars": cars[h], "wind": wind[h], "x": 1}
        for h in range(300)
    ]
    hourly_readings = [
        {"ts": at(hours=hour), "pm25": value} for hour, value in enumerate(pm25)
    ]
    result = influences.estimate_factor_effects(
        readings(spark, *hourly_readings, {"city_id": 2}, {"city_id": 3, "pm25": 1}),
        make_df(
            spark,
            "city_id bigint, hour bigint, cars double, wind double, x double, y double",
            factor_rows,
        ),
        cities(spark, {}, {}, {}, {}),
    )
    expected_reasons = [
        None,
        None,
        "constant",
        "not_reported",
        *["no_pm25"] * 4,
        *["too_little_data"] * 4,
    ]
    assert values(result, "reason") == expected_reasons
    result = to_pandas(result.where("reason is null")).sort_values("factor")

    design = np.column_stack([cars, wind, np.ones(300)])
    slopes, [squared_error], *_ = np.linalg.lstsq(design, np.log1p(pm25))
    std_errors = np.sqrt(
        squared_error / 297 * np.diag(np.linalg.inv(design.T @ design))
    )
    assert result.effect_percent.tolist() == pytest.approx(
        100 * np.expm1(slopes * design.std(axis=0, ddof=1))[:2]
    )
    assert result.t_value.tolist() == pytest.approx((slopes / std_errors)[:2])
    assert result.level_in_spikes.iloc[1] < -1


def test_every_reporting_city_has_estimate_or_reason_per_factor(spark, sample):
    result = to_pandas(queries.weather_traffic_effects(spark, sample.folder))
    reporting_city_count = sample.cities.join(
        sample.readings, "city_id", "left_semi"
    ).count()
    assert result.factor.value_counts().to_dict() == dict.fromkeys(
        influences.FACTORS, reporting_city_count
    )
    assert (
        result.reason.isna() == result.t_value.notna()
    ).all() and result.reason.isna().mean() > 0.7
    assert result.r_squared.dropna().between(-1e-9, 1).all()


def test_country_percentiles_stay_within_rank_error_bound(spark, sample):
    history = to_pandas(sample.readings.join(sample.cities, "city_id").fillna("none"))
    history["week_start"] = (
        history.ts - pd.to_timedelta(history.ts.dt.weekday, "D")
    ).dt.date
    unpivoted = history.melt(
        ["country", "week_start"], list(POLLUTANTS), "pollutant"
    ).query("value >= 0")
    groups = unpivoted.groupby(["country", "week_start", "pollutant"]).value
    result = approx_country_percentiles(spark, sample.folder).fillna("none").collect()
    assert len(result) == groups.ngroups
    for row in result:
        group = groups.get_group(row[:3])
        assert row.samples == len(group)
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert (group <= estimate).sum() >= (quantile - 0.005) * len(group) - 1
            assert (group < estimate).sum() <= (quantile + 0.005) * len(group) + 1


def test_approx_alerting_city_counts_are_within_tolerance(spark, sample):
    alerts = to_pandas(sample.alerts.dropna(subset=["city_id", "pollutant"]))
    alerts["day"] = alerts.ts.dt.date
    result = approx_alerting_cities(spark, sample.folder).collect()
    assert len(result) == alerts.groupby(["day", "pollutant"]).ngroups
    for row in result:
        week = alerts[
            (alerts.pollutant == row.pollutant)
            & alerts.day.between(row.utc_day - timedelta(days=6), row.utc_day)
        ]
        day = week[week.day == row.utc_day]
        assert row.alerts == len(day)
        assert row.cities_day == pytest.approx(day.city_id.nunique(), rel=0.05, abs=2)
        assert row.cities_week == pytest.approx(week.city_id.nunique(), rel=0.05, abs=2)
