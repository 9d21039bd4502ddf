"""Backtest forecasts built from historical data only against later outcomes in the large sample."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from platterlake.functions.sensors import SECTOR_COUNTERS
from platterlake.modeling import outlook
from platterlake.sources.datasets import read_reports
from tests import brute_force
from tests.brute_force import area_under_roc, reports_by_drive

# The end of the first month of every quarter that has a quarter of history before it.
AS_OF_DATES = [
    date(2019, 1, 31),
    date(2019, 4, 30),
    date(2019, 7, 31),
    date(2019, 10, 31),
    date(2020, 1, 31),
]


@pytest.mark.parametrize("start", [date(2019, 10, 1), date(2020, 1, 1)])
def test_forecast_outperforms_fleet_wide_rate_baseline(spark, large_sample_dir, start):
    drives = reports_by_drive(large_sample_dir)
    history = [
        (serial, r["day"], r["failed"])
        for serial, rows in drives.items()
        for r in rows
        if r["day"] < start
    ]
    failure_rate = len({row[:2] for row in history if row[2]}) / len(
        {row[:2] for row in history}
    )
    result = outlook.forecast_failures(
        read_reports(spark, large_sample_dir), start, start + timedelta(90)
    ).collect()
    baseline_sse = sum(
        (row.drives * 91 * failure_rate - row.actual) ** 2 for row in result
    )
    assert sum((row.forecast - row.actual) ** 2 for row in result) < baseline_sse


@pytest.fixture(scope="module")
def outcomes(spark, large_sample_dir):
    """Map each as-of date to (remaining-life estimate, observed days in service after that date, failed) tuples."""
    drives = reports_by_drive(large_sample_dir)
    outcomes_by_date = defaultdict(list)
    for as_of in AS_OF_DATES:
        for row in outlook.estimate_remaining_life(
            read_reports(spark, large_sample_dir), as_of
        ).collect():
            failed_day = brute_force.failed_day(drives[row.serial_number])
            last_day = failed_day or max(
                report["day"] for report in drives[row.serial_number]
            )
            outcomes_by_date[as_of].append(
                (row, (last_day - as_of).days, failed_day is not None)
            )
    return outcomes_by_date


def test_about_ten_percent_of_drives_fail_before_lower_bound(outcomes):
    # Exclude drives retired before their lower bound: they are censored, so their outcome is unknown.
    estimates = outcomes[date(2019, 10, 31)]
    failed_early = [
        days < row.days_left_low
        for row, days, failed in estimates
        if failed or days >= row.days_left_low
    ]
    assert 0.05 < np.mean(failed_early) < 0.16


def test_drives_with_lower_remaining_life_fail_sooner(outcomes, large_sample_dir):
    """Check that the estimate's ROC AUC exceeds a raw error-count baseline on every as-of date.

    A month in which many healthy drives fail at once limits the AUC of any ranking, so only the mean AUC
    has a fixed threshold.
    """
    drives = reports_by_drive(large_sample_dir)
    auc_scores = []

    def count_sector_errors(estimate):
        last_week = [
            row
            for row in drives[estimate.serial_number]
            if 0 <= (estimate.as_of - row["day"]).days < 7
        ]
        return sum(
            max([0, *(row[counter] or 0 for row in last_week)])
            for counter in SECTOR_COUNTERS
        )

    for estimates in outcomes.values():
        labeled = [
            (row, int(failed and days <= 30))
            for row, days, failed in estimates
            if failed or days >= 30
        ]
        labels = [label for _, label in labeled]
        auc_scores.append(
            area_under_roc(labels, [-row.days_left for row, _ in labeled])
        )
        assert auc_scores[-1] > area_under_roc(
            labels, [count_sector_errors(row) for row, _ in labeled]
        )
    assert len(auc_scores) == len(AS_OF_DATES) and np.mean(auc_scores) > 0.75
