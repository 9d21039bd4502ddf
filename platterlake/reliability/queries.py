"""Query entry points that run the reliability reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from platterlake.reliability import incidents, rates, sketches, trends, warning_signs
from platterlake.sources.datasets import read_reports, read_table
from platterlake.sources.storage import create_session_folder


def model_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's annualized failure rate with a 95% confidence interval."""
    return rates.compute_model_rates(read_reports(spark, data_dir))


def quarterly_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by failure rate in each quarter, including their cumulative rate."""
    return rates.rank_models_by_quarter(read_reports(spark, data_dir))


def catalog_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates and lost hardware value by drive type and capacity."""
    return rates.compute_catalog_rates(
        read_reports(spark, data_dir), read_table(spark, data_dir, "drive_models")
    )


def datacenter_failure_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each datacenter's observed failures with those expected from its model mix."""
    return rates.compute_datacenter_ratios(read_reports(spark, data_dir))


def age_failure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate by power-on time, in half-year buckets."""
    return rates.compute_age_curve(read_reports(spark, data_dir))


def temperature_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate by mean drive temperature over the preceding week."""
    return rates.compute_temperature_rates(read_reports(spark, data_dir))


def rolling_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's failure rate over a trailing 30-day window."""
    return trends.compute_rolling_brand_rates(read_reports(spark, data_dir))


def failure_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with failure counts far above the baseline of the preceding four weeks."""
    return trends.detect_spike_days(read_reports(spark, data_dir))


def warning_sign_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well a non-zero error counter predicts drive failure."""
    return warning_signs.warning_sign_table(read_reports(spark, data_dir))


def pre_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error counter trends over the 30 days before a failure."""
    return warning_signs.compute_pre_failure_trend(read_reports(spark, data_dir))


def at_risk_drives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each datacenter's top 20 working drives by error counter growth over the last two weeks."""
    return warning_signs.at_risk_drives(read_reports(spark, data_dir))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures into incidents by proximity in location and time."""
    return incidents.group_failures_into_incidents(read_reports(spark, data_dir))


def approx_distinct_drives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct drives per model and period from stored monthly sketches."""
    monthly_sketches = sketches.write_monthly_sketches(
        read_reports(spark, data_dir), create_session_folder(spark, "sketches")
    )
    return sketches.estimate_distinct_drives(monthly_sketches)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of health readings per model, as a basis for alert thresholds."""
    return sketches.estimate_sensor_quantiles(read_reports(spark, data_dir))
