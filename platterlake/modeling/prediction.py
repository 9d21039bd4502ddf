"""Train, score and backtest a model that predicts failure within 30 days from a drive's recent SMART readings."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.functions.sensors import (
    HOURS_PER_YEAR,
    TREND_WINDOW_DAYS,
    SECTOR_COUNTERS,
    count_or_zero,
)
from platterlake.operators.calendar import day_window
from platterlake.operators.drives import get_first_failures
from platterlake.operators.grouping import aggregate_by_key
from platterlake.operators.reports import (
    DRIVE_DAY_KEY,
    SERIAL,
    aggregate_by_drive_day,
    get_valid_reports,
)
from platterlake.sources import storage

HORIZON_DAYS = 30

# Risk is assumed to increase with each feature, so the coefficients are constrained to be non-negative.
FEATURES = (
    "sector_errors",
    "error_rise",
    "is_rising",
    "has_timeouts",
    "years_on",
    "is_new",
)

# Training features are rounded to a multiple of this, so identical examples collapse into one weighted row.
_FEATURE_RESOLUTION = 0.25
_L2_PENALTY = 1e-4
_MAX_AGE_YEARS = 10.0


def _build_labeled_examples(raw: DataFrame, start: date | None, end: date) -> DataFrame:
    """Compute the features and ``label`` of each drive-day in the period that precedes the drive's first failure."""
    period_reports = raw.where(F.col("date") <= end.isoformat())
    if start:
        period_reports = period_reports.where(
            F.col("date") >= (start - timedelta(TREND_WINDOW_DAYS)).isoformat()
        )
    drive_days = aggregate_by_drive_day(
        get_valid_reports(period_reports),
        sum(count_or_zero(F.max(name)) for name in SECTOR_COUNTERS).alias("errors"),
        F.max(F.coalesce(*SECTOR_COUNTERS).isNotNull()).alias("has_readings"),
        F.signum(count_or_zero(F.max("smart_188_raw"))).alias("has_timeouts"),
        F.max("smart_9_raw").alias("hours"),
    )
    rolling_min_errors = F.min(F.when(F.col("has_readings"), F.col("errors"))).over(
        day_window(1 - TREND_WINDOW_DAYS, 0, [SERIAL])
    )
    drive_days = drive_days.withColumn(
        "rise", count_or_zero(F.col("errors") - rolling_min_errors)
    )
    if start:
        drive_days = drive_days.where(F.col("day") >= start)

    days_to_failure = F.datediff("failed_day", "day")
    # The window already sorted the rows by drive. With a sort-merge join, each task holds only its own drives' failures.
    drive_days = drive_days.join(
        storage.materialize(get_first_failures(raw)).hint("merge"), SERIAL, "left"
    )
    return drive_days.where(
        F.col("failed_day").isNull() | (days_to_failure > 0)
    ).select(
        *DRIVE_DAY_KEY,
        (days_to_failure <= HORIZON_DAYS).eqNullSafe(True).cast("int").alias("label"),
        F.log1p("errors").alias("sector_errors"),
        F.log1p("rise").alias("error_rise"),
        F.signum("rise").alias("is_rising"),
        "has_timeouts",
        F.least(count_or_zero("hours") / HOURS_PER_YEAR, F.lit(_MAX_AGE_YEARS)).alias(
            "years_on"
        ),
        (F.col("hours") < HOURS_PER_YEAR / 12)
        .eqNullSafe(True)
        .cast("double")
        .alias("is_new"),
    )


def train(raw: DataFrame, cutoff_date: date, model_path: str) -> None:
    """Fit a logistic regression on the rows dated before ``cutoff_date`` and overwrite the model at ``model_path``.

    The last 30 days are only used to label earlier examples, because their own labels are not known yet.
    """
    spark = raw.sparkSession
    examples = _build_labeled_examples(
        raw, None, cutoff_date - timedelta(HORIZON_DAYS + 1)
    )
    rounded_features = [
        (F.round(F.col(name) / _FEATURE_RESOLUTION) * _FEATURE_RESOLUTION).alias(name)
        for name in FEATURES
    ]
    weighted = examples.groupBy(*rounded_features, "label").agg(
        F.count("*").alias("weight")
    )
    # Add two synthetic examples as a prior, a healthy drive that survived and a degraded one that failed,
    # so the fit is still defined for a fleet with no failures.
    prior = spark.range(2, numPartitions=1).select(
        *(F.col("id").cast("double").alias(name) for name in FEATURES),
        F.col("id").alias("label"),
        F.lit(1).alias("weight"),
    )
    lower_bounds = Matrices.dense(1, len(FEATURES), [0.0] * len(FEATURES))
    regression = LogisticRegression(
        weightCol="weight", regParam=_L2_PENALTY, lowerBoundsOnCoefficients=lower_bounds
    )
    with storage.scratch_folder(spark, "training") as scratch_dir:
        training = storage.materialize(
            weighted.unionByName(prior), f"{scratch_dir}/examples"
        )
        model = regression.fit(_with_feature_vector(training))
    model.write().overwrite().save(model_path)


def score(raw: DataFrame, start: date, end: date, model_path: str) -> DataFrame:
    """Score each drive-day in the period with a saved model, returning its ``risk`` and its ``label`` as known so far."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_feature_vector(_build_labeled_examples(raw, start, end))
    )
    return scored.select(
        *DRIVE_DAY_KEY, "label", vector_to_array("probability")[1].alias("risk")
    )


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.array(*FEATURES)))


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the ROC AUC of ``risk`` against ``label``, or None unless both classes are present."""
    if scores.select("label").distinct().count() < 2:
        return None
    # Pre-aggregate: the evaluator holds a partition's distinct scores in memory, and one input split has millions.
    weighted = aggregate_by_key(scores, ["risk", "label"], F.count("*").alias("weight"))
    # Disable binning so the result does not depend on partitioning.
    return BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="weight", numBins=0
    ).evaluate(weighted)


@dataclass(frozen=True)
class BacktestResult:
    """The materialized ``scores`` of a holdout period and their area under the ROC curve."""

    scores: DataFrame
    area_under_roc: float | None


def run_backtest(
    raw: DataFrame, start: date, end: date, output_dir: str
) -> BacktestResult:
    """Train on earlier data and score the period, writing ``model``, ``scores`` and ``evaluation`` to ``output_dir``."""
    train(raw, start, f"{output_dir}/model")
    scores = storage.materialize(
        score(raw, start, end, f"{output_dir}/model"), f"{output_dir}/scores"
    )
    auc = area_under_roc(scores)
    evaluation = raw.sparkSession.range(1, numPartitions=1).select(
        F.lit(start).alias("first_day"),
        F.lit(end).alias("last_day"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
    evaluation.write.mode("overwrite").json(f"{output_dir}/evaluation")
    return BacktestResult(scores, auc)
