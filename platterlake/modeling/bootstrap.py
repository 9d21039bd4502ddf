"""Bootstrap confidence intervals for the yearly failure rate, accounting for correlation between a drive's days."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.functions.rates import AFR_SCALE_FACTOR
from platterlake.operators.reports import (
    SERIAL,
    exposure_aggs,
    aggregate_by_drive_month,
    get_valid_reports,
)

_RESULT_SCHEMA = "year int, drives bigint, afr double, afr_low double, afr_high double"
_RESAMPLES_PER_BATCH = 100


def bootstrap_yearly_rates(
    raw: DataFrame, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Compute each year's annualized failure rate, with a 95% percentile interval from resampling whole drives.

    Drives with the same numbers of observed and failed days are interchangeable, and a year has fewer than 68,000
    such combinations. Sampling drives with replacement is therefore equivalent to one multinomial draw over the
    combinations, whose cost does not depend on the number of drives.
    """
    histogram = (
        aggregate_by_drive_month(get_valid_reports(raw))
        .groupBy(SERIAL, F.year("month").alias("year"))
        .agg(*exposure_aggs())
        .groupBy("year", "days_observed", "failures")
        .agg(F.count("*").alias("drives"))
    )

    def bootstrap_year(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["days_observed", "failures"])
        drives, days, failures = (
            pdf[name].to_numpy() for name in ("drives", "days_observed", "failures")
        )
        rng = np.random.default_rng(seed)
        rates = []
        for offset in range(0, resamples, _RESAMPLES_PER_BATCH):
            samples = rng.multinomial(
                drives.sum(),
                drives / drives.sum(),
                min(_RESAMPLES_PER_BATCH, resamples - offset),
            )
            rates.extend(AFR_SCALE_FACTOR * (samples @ failures) / (samples @ days))
        observed_afr = AFR_SCALE_FACTOR * (drives @ failures) / (drives @ days)
        return pd.DataFrame(
            [(*key, drives.sum(), observed_afr, *np.quantile(rates, [0.025, 0.975]))]
        )

    return histogram.groupBy("year").applyInPandas(bootstrap_year, _RESULT_SCHEMA)
