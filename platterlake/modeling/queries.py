"""Query entry points that run the models on a data directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platterlake.modeling import (
    anomalies,
    bootstrap,
    clusters,
    factors,
    outlook,
    prediction,
    spares,
    survival,
)
from platterlake.modeling.transfers import plan_transfers
from platterlake.sources.datasets import read_reports, read_table
from platterlake.sources.storage import create_session_folder

log = logging.getLogger(__name__)


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of each model's drives that survive a given time in service."""
    return survival.estimate_survival_curves(read_reports(spark, data_dir))


def weibull_life_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull lifetime distribution per model to distinguish early failures from wear-out."""
    return survival.fit_weibull_by_model(read_reports(spark, data_dir))


def bootstrap_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's failure rate with a 95% confidence interval, bootstrapped by drive."""
    return bootstrap.bootstrap_yearly_rates(read_reports(spark, data_dir))


def rate_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit the effects of model, datacenter and age on the failure rate."""
    return factors.fit_rate_factors(read_reports(spark, data_dir))


def failure_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict 30-day failure risk from 2019-12-01 through 2020-03-01, using a model trained on earlier rows."""
    raw = read_reports(spark, data_dir)
    output_dir = create_session_folder(spark, "predictor")
    backtest = prediction.run_backtest(
        raw, date(2019, 12, 1), date(2020, 3, 1), output_dir
    )
    log.info(
        "The predictor in %s has an area under the ROC curve of %s",
        output_dir,
        backtest.area_under_roc,
    )
    return backtest.scores


def failure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's forecast and actual failures for Q1 2020."""
    return outlook.forecast_failures(
        read_reports(spark, data_dir), date(2020, 1, 1), date(2020, 3, 31)
    )


def spare_stock_plan(
    spark: SparkSession, data_dir: str, service_level: float = 0.95
) -> DataFrame:
    """Compute how many spares of each model each datacenter should order for Q1 2020."""
    raw = read_reports(spark, data_dir)
    stock = read_table(spark, data_dir, "spare_stock")
    return spares.plan_spares(
        raw, stock, date(2020, 1, 1), date(2020, 3, 31), service_level
    )


def spare_transfers(
    spark: SparkSession, data_dir: str, service_level: float = 0.95
) -> DataFrame:
    """Plan transfers of spares between datacenters for Q1 2020, and the quantities left to order."""
    raw = read_reports(spark, data_dir)
    stock = read_table(spark, data_dir, "spare_stock")
    return plan_transfers(
        raw, stock, date(2020, 1, 1), date(2020, 3, 31), service_level
    )


def remaining_life_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the remaining days of service of each active drive, with lower and upper bounds."""
    return outlook.estimate_remaining_life(read_reports(spark, data_dir))


def health_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster drives by their error patterns."""
    return clusters.cluster_drives_by_health(read_reports(spark, data_dir))


def sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drive-days from 2020 onward that are outliers relative to their model's earlier readings."""
    return anomalies.sensor_anomalies(
        read_reports(spark, data_dir), since=date(2020, 1, 1)
    )
