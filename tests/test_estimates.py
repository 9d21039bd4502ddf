"""Tests for estimates and fitted models, checked against brute-force results or optimality conditions."""

import itertools
import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platterlake.functions.sensors import SECTOR_COUNTERS
from platterlake.modeling import clusters, outlook, poisson, prediction, queries, spares
from platterlake.reliability import queries as reliability
from platterlake.reliability import sketches
from platterlake.sources.datasets import read_reports
from tests import brute_force, made_up
from tests.brute_force import area_under_roc, reports_by_drive
from tests.comparison import assert_rows_equal


def test_approx_distinct_drives_matches_exact_counts(spark, data_dir):
    serials = defaultdict(list)
    for serial, reports in reports_by_drive(data_dir).items():
        for row in reports:
            month = row["date"][:7]
            for period in (
                month,
                f"{month[:4]}-Q{(row['day'].month + 2) // 3}",
                month[:4],
                "all",
            ):
                serials[row["model"], period].append(serial)
    expected = [(*key, len(group), len(set(group))) for key, group in serials.items()]
    assert_rows_equal(reliability.approx_distinct_drives(spark, data_dir), expected)


def test_sketches_are_accurate_and_deterministic_at_high_cardinality(spark, tmp_path):
    raw_df = spark.range(300_000).select(
        F.concat(F.lit("2019-0"), F.col("id") % 3 + 1, F.lit("-01")).alias("date"),
        (F.col("id") % 200_000).cast("string").alias("serial_number"),
        F.lit("ST4000").alias("model"),
        F.lit("0").alias("failure"),
    )

    def estimate_by_period(df):
        sketches_df = sketches.write_monthly_sketches(df, str(tmp_path / "sketches"))
        return {
            row.period: row.approx_drives
            for row in sketches.estimate_distinct_drives(sketches_df).collect()
        }

    counts = estimate_by_period(raw_df)
    assert counts["all"] == pytest.approx(200_000, rel=0.03) and counts[
        "2019-02"
    ] == pytest.approx(100_000, rel=0.03)
    assert estimate_by_period(raw_df.union(raw_df).repartition(7)) == counts


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for row in brute_force.table(data_dir, "drive_days"):
        for name in sketches.THRESHOLD_ATTRIBUTES:
            if row[name] is not None:
                values[row["model"], name].append(row[name])
    result = reliability.approx_sensor_quantiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in result],
        [(*key, len(readings)) for key, readings in values.items()],
    )
    for row in result:
        readings = sorted(values[row.model, row.attribute])
        for name, q in sketches.QUANTILES.items():
            left_rank = bisect_left(readings, row[name])
            right_rank = bisect_right(readings, row[name])
            assert (q - 0.002) * len(readings) - 1 <= right_rank and left_rank <= (
                q + 0.002
            ) * len(readings) + 1
            assert left_rank < right_rank


def test_bootstrap_matches_drive_level_resampling(spark, data_dir):
    counts_by_year = defaultdict(list)
    for reports in reports_by_drive(data_dir).values():
        for year in {row["day"].year for row in reports}:
            days = [
                (row["day"], row["failed"])
                for row in reports
                if row["day"].year == year
            ]
            counts_by_year[year].append(
                (
                    len({day for day, _ in days}),
                    len({day for day, failed in days if failed}),
                )
            )
    result = queries.bootstrap_failure_rates(spark, data_dir).collect()
    assert {row.year for row in result} == set(counts_by_year)
    assert_rows_equal(
        queries.bootstrap_failure_rates(spark, data_dir), result, tolerance=0
    )
    for row in result:
        days, failures = np.array(counts_by_year[row.year]).T
        indices = np.random.default_rng(1).integers(len(days), size=(10_000, len(days)))
        low, high = np.quantile(
            36500 * failures[indices].sum(axis=1) / days[indices].sum(axis=1),
            [0.025, 0.975],
        )
        assert (row.drives, row.afr) == (
            len(days),
            pytest.approx(36500 * failures.sum() / days.sum()),
        )
        assert (row.afr_low, row.afr_high) == pytest.approx(
            (low, high), abs=0.1 * (high - low)
        )


def test_weibull_fit_maximizes_likelihood(spark, data_dir):
    groups = defaultdict(list)
    for reports in reports_by_drive(data_dir).values():
        failed_day = brute_force.failed_day(reports)
        days = [row["day"] for row in reports]
        for group in {brute_force.usual_model(reports), None}:
            groups[group].append(
                (
                    ((failed_day or max(days)) - min(days)).days + 1,
                    failed_day is not None,
                )
            )
    failure_times = {
        group: [duration for duration, failed in lifetimes if failed]
        for group, lifetimes in groups.items()
    }
    result = queries.weibull_life_fit(spark, data_dir).collect()
    expected = [
        (group, len(groups[group]), len(t))
        for group, t in failure_times.items()
        if len(t) >= 3 and len(set(t)) > 1
    ]
    assert_rows_equal([row[:3] for row in result], expected)
    for row in result:
        duration, failed = np.array(groups[row.model], float).T
        ratio = duration / row.scale_days
        assert (ratio**row.shape).sum() == pytest.approx(failed.sum())
        gradient = failed @ (
            1 / row.shape + np.log(ratio)
        ) - ratio**row.shape @ np.log(ratio)
        assert gradient == pytest.approx(0, abs=1e-7)
        assert math.exp(
            -((row.median_days / row.scale_days) ** row.shape)
        ) == pytest.approx(0.5)


def test_rate_factors_match_dense_newton_fit(spark, data_dir):
    drive_days = {}
    for serial, reports in reports_by_drive(data_dir).items():
        for row in reports:
            if (
                None not in (row["model"], row["datacenter"], row["smart_9_raw"])
                and row["smart_9_raw"] >= 0
            ):
                age = str(row["smart_9_raw"] // 8760)
                cell = (
                    ("model", row["model"]),
                    ("datacenter", row["datacenter"]),
                    ("age", age),
                )
                drive_days[serial, row["day"], cell] = (
                    drive_days.get((serial, row["day"], cell), False) or row["failed"]
                )
    days = Counter(cell for *_, cell in drive_days)
    failures = Counter(key[2] for key, failed in drive_days.items() if failed)
    levels = sorted({level for cell in days for level in cell})
    expected = []
    if levels:
        design = np.array(
            [[1, *(level in cell for level in levels)] for cell in days], float
        )
        n = np.array(list(days.values()))
        y = np.array([failures[cell] for cell in days])
        ridge = np.diag([0.0] + [1.0] * len(levels))
        weights = np.zeros(len(levels) + 1)
        weights[0] = np.log(y.sum() / n.sum())
        for _ in range(200):
            mean = n * np.exp(design @ weights)
            weights += (
                np.linalg.solve(
                    (design.T * mean) @ design + ridge,
                    design.T @ (y - mean) - ridge @ weights,
                )
                / 2
            )
        totals = zip(
            levels, (n @ design)[1:], (y @ design)[1:], np.exp(weights[1:]).tolist()
        )
        expected = [
            (*level, int(observed), int(failed), ratio)
            for level, observed, failed, ratio in totals
        ]
    assert_rows_equal(
        queries.rate_factor_fit(spark, data_dir), expected, tolerance=1e-8
    )


def test_rate_fit_supports_high_cardinality_factors(spark):
    rng = np.random.default_rng(0)
    levels = np.unique(
        np.column_stack([np.arange(15_000) % 5000, rng.integers(4500, size=15_000)]),
        axis=0,
    )
    days = rng.integers(1, 400, len(levels))
    failures = rng.poisson(days * 0.002 * np.exp(np.sin(levels).sum(axis=1)))
    factor_columns = {"a": levels[:, 0].astype(str), "b": levels[:, 1].astype(str)}
    cells_df = spark.createDataFrame(
        pa.table(factor_columns | {"days_observed": days, "failures": failures})
    )
    fit = poisson.fit_rates(cells_df, {"a": 1.0, "b": 1.0})

    effects = np.zeros((2, 5000))
    for row in fit.effects.collect():
        effects["ab".index(row.factor), int(row.level)] = row.effect
    assert (np.count_nonzero(effects, axis=1) > 4096).all()
    # At the penalized likelihood maximum, each level's residuals sum to its effect.
    residuals = failures - days * np.exp(
        fit.intercept + effects[0, levels[:, 0]] + effects[1, levels[:, 1]]
    )
    assert np.array(
        [np.bincount(column, residuals, 5000) for column in levels.T]
    ) == pytest.approx(effects, abs=1e-7)


@pytest.fixture(scope="module")
def spread_dir(tmp_path_factory):
    """Write 6,000 drives with distinct error profiles, uniformly distributed on the log scale used for clustering."""
    counts = (
        np.exp(np.random.default_rng(0).uniform(0, 12, (6000, len(SECTOR_COUNTERS))))
        .astype(int)
        .tolist()
    )
    rows = [
        made_up.report(f"D{n}", date(2019, 1, 1), **dict(zip(SECTOR_COUNTERS, c)))
        for n, c in enumerate(counts)
    ]
    return made_up.write_tables(tmp_path_factory.mktemp("spread"), {"drive_days": rows})


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir", "spread_dir"])
def test_health_clusters_converge_to_low_cost_kmeans_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    drives = reports_by_drive(data_dir)
    result = queries.health_clusters(spark, data_dir).collect()
    assert sorted(row.serial_number for row in result) == sorted(drives)
    if not result:
        return
    max_counts = [
        [
            max(0, *(r[c] or 0 for r in drives[row.serial_number]))
            for c in SECTOR_COUNTERS
        ]
        for row in result
    ]
    points = np.log1p(np.array(max_counts, float))
    labels = np.array([row.cluster for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert [row.severity for row in result] == pytest.approx(points.sum(axis=1))
    assert [row.distance for row in result] == pytest.approx(
        distances[np.arange(len(labels)), labels], abs=1e-9
    )
    assert (np.diff(centroids.sum(axis=1)) >= 0).all() and (
        distances.argmin(axis=1) == labels
    ).mean() >= 0.99
    assert sum(row.distance**2 for row in result) <= 1.05 * min(
        lloyd_cost(points, seed) for seed in range(10)
    )


def lloyd_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 5, replace=False
    )
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return squared_distances.min(axis=1).sum()


def test_assigns_one_cluster_per_profile_when_fewer_profiles_than_clusters(spark):
    errors = {"a": None, "b": -1, "c": 10**9, "d": 10**9 + 1}
    rows = [
        made_up.report(serial, date(2019, 1, 1), smart_5_raw=count)
        for serial, count in errors.items()
    ]
    result = clusters.cluster_drives_by_health(
        spark.createDataFrame(made_up.make_arrow_table("drive_days", rows))
    )
    assert_rows_equal(
        result.select("serial_number", "cluster"),
        [("a", 0), ("b", 0), ("c", 1), ("d", 2)],
    )


def test_predictions_cover_period_and_auc_is_no_worse_than_error_count_baseline(
    spark, data_dir, sample_dir
):
    labels, errors = {}, Counter()
    for serial, reports in reports_by_drive(data_dir).items():
        failed_day = brute_force.failed_day(reports) or date.max
        for row in reports:
            if (
                date(2019, 12, 1) <= row["day"] <= date(2020, 3, 1)
                and row["day"] < failed_day
            ):
                labels[serial, row["day"]] = int((failed_day - row["day"]).days <= 30)
                errors[serial, row["day"]] = max(
                    errors[serial, row["day"]],
                    sum(row[c] or 0 for c in SECTOR_COUNTERS),
                )
    result = queries.failure_prediction(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in result], [(*key, label) for key, label in labels.items()]
    )
    assert all(0 <= row.risk <= 1 for row in result)
    if data_dir == sample_dir:
        y_true = [row.label for row in result]
        baseline_auc = area_under_roc(y_true, [errors[row[:2]] for row in result])
        assert (
            area_under_roc(y_true, [row.risk for row in result]) >= baseline_auc - 0.03
        )


def test_backtest_has_no_future_leakage_and_reports_auc(spark, tmp_path, sample_dir):
    raw_df = read_reports(spark, sample_dir)
    start = date(2019, 12, 1)
    cutoff = date(2019, 12, 10)
    full_run = prediction.run_backtest(
        raw_df, start, date(2020, 3, 1), str(tmp_path / "all")
    )
    partial_run = prediction.run_backtest(
        raw_df.where(F.col("date") <= cutoff.isoformat()),
        start,
        cutoff,
        str(tmp_path / "early"),
    )
    assert_rows_equal(
        partial_run.scores.drop("label"),
        full_run.scores.where(F.col("day") <= cutoff).drop("label").collect(),
        1e-4,
    )

    scores = full_run.scores.toPandas()
    [evaluation] = [
        json.loads(file.read_text())
        for file in (tmp_path / "all" / "evaluation").glob("*.json")
    ]
    assert evaluation["area_under_roc"] == pytest.approx(
        area_under_roc(scores.label, scores.risk), abs=2e-3
    )


def get_in_service_drives(data_dir, as_of, max_inactive_days=6):
    """Map each drive in service on ``as_of`` to its most frequent model up to that date and its first later failure date."""
    drives = {}
    for serial, reports in reports_by_drive(data_dir).items():
        history = [row for row in reports if row["day"] <= as_of]
        if any(
            (as_of - row["day"]).days <= max_inactive_days for row in history
        ) and not brute_force.failed_day(history):
            drives[serial] = (
                brute_force.usual_model(history),
                brute_force.failed_day(reports) or date.max,
            )
    return drives


def test_forecast_reports_exact_drive_and_failure_counts(spark, data_dir):
    drives = get_in_service_drives(data_dir, date(2019, 12, 31)).values()
    failures = Counter(
        model for model, failed_day in drives if failed_day <= date(2020, 3, 31)
    )
    result = queries.failure_forecast(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in result],
        [(m, n, failures[m]) for m, n in Counter(m for m, _ in drives).items()],
    )
    assert all(0 <= row.forecast <= row.drives for row in result)


def test_remaining_life_has_ordered_bounds_for_every_in_service_drive(spark, data_dir):
    latest = max(
        (row["day"] for rows in reports_by_drive(data_dir).values() for row in rows),
        default=date.min,
    )
    result = queries.remaining_life_estimate(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in result],
        [
            (s, m, latest)
            for s, (m, _) in get_in_service_drives(data_dir, latest, 7).items()
        ],
    )
    assert all(
        0 < row.days_left_low <= row.days_left <= row.days_left_high for row in result
    )


@pytest.mark.parametrize("received_at", [datetime(2020, 3, 31), datetime(2021, 3, 31)])
def test_remaining_life_ignores_future_dated_row(spark, sample_dir, received_at):
    raw_df = read_reports(spark, sample_dir)
    expected = outlook.estimate_remaining_life(raw_df).collect()
    future_row = made_up.report(
        expected[0].serial_number, date(2021, 3, 30), received_at=received_at
    )
    with_future_df = raw_df.union(
        spark.createDataFrame(made_up.make_arrow_table("drive_days", [future_row]))
    )
    assert_rows_equal(
        outlook.estimate_remaining_life(with_future_df), expected, tolerance=1e-6
    )


def test_poisson_quantile_handles_extreme_means(spark):
    def compute_expected_quantile(mean):
        pmf = (
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            for count in itertools.count()
        )
        return next(
            count for count, cdf in enumerate(itertools.accumulate(pmf)) if cdf >= 0.95
        )

    means_df = spark.createDataFrame(
        [(mean,) for mean in (0.0, 1e-9, 0.05, 0.06, 3.0, 219.0, 900.0, 1e5)],
        "mean double",
    )
    result = means_df.select(
        "mean", spares.poisson_quantile(F.col("mean"), 0.95)
    ).collect()
    assert all(
        quantile == (compute_expected_quantile(mean) if mean else 0)
        for mean, quantile in result
    )


@pytest.mark.parametrize("service_level", [0.95, 0.5])
def test_spare_stock_plan_covers_lead_time_demand(spark, data_dir, service_level):
    as_of = date(2019, 12, 31)
    reports = reports_by_drive(data_dir)
    failure_flags = defaultdict(list)
    for serial, (model, failed_day) in get_in_service_drives(data_dir, as_of).items():
        located_reports = [
            row
            for row in reports[serial]
            if row["day"] <= as_of and row["datacenter"] is not None
        ]
        locations = [(as_of - row["day"], row["datacenter"]) for row in located_reports]
        failure_flags[min(locations)[1] if locations else None, model].append(
            failed_day <= date(2020, 3, 31)
        )
    plan = queries.spare_stock_plan(spark, data_dir, service_level).collect()
    assert_rows_equal(
        [row[:3] for row in plan],
        [(*key, len(flags)) for key, flags in failure_flags.items()],
    )
    for row in plan:
        stock = [] if None in row[:2] else brute_force.table(data_dir, "spare_stock")
        lots = [lot for lot in stock if (lot["datacenter"], lot["model"]) == row[:2]]
        assert row.in_stock == sum(max(lot["quantity"] or 0, 0) for lot in lots)
        assert row.lead_days == max(
            {lot["lead_days"] for lot in lots} & set(range(1, 366)), default=30
        )
        mean = row.forecast * row.lead_days / 91
        pmf = [
            math.exp(-mean) * mean**count / math.factorial(count)
            for count in range(row.needed + 1)
        ]
        assert sum(pmf[:-1]) < service_level <= sum(pmf)
        assert 0 <= row.forecast <= row.drives and row.to_order == max(
            row.needed - row.in_stock, 0
        )
    history = [
        (serial, r["day"], r["failed"])
        for serial, rows in reports.items()
        for r in rows
        if r["day"] <= as_of
    ]
    rate = len({row[:2] for row in history if row[2]}) / max(
        len({row[:2] for row in history}), 1
    )
    baseline_sse = sum(
        (row.drives * 91 * rate - sum(failure_flags[row[:2]])) ** 2 for row in plan
    )
    assert (
        sum((row.forecast - sum(failure_flags[row[:2]])) ** 2 for row in plan)
        <= 20 + baseline_sse
    )
