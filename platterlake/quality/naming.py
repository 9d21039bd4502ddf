"""Naming checks: custom brand rules, unbranded models and serial number variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.functions.brands import OTHER_BRAND, brand, likely_brand
from platterlake.functions.columns import most_frequent
from platterlake.functions.text import empty_to_null, is_non_empty, normalize_serial
from platterlake.operators.reports import SERIAL
from platterlake.operators.summaries import MEASURES, measure_aggs
from platterlake.sources import storage


def classify_models(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each model with its counts and the rule with the lowest ``rule_id`` whose ``model_prefix`` matches.

    To avoid a cross join with the rules, each model is exploded into its prefixes, up to the length of the
    longest rule prefix, and these are matched with an equi-join.
    """
    rules_by_prefix = rules.groupBy("model_prefix").agg(
        F.min(F.struct("rule_id", "label")).alias("rule"), F.count("*").alias("rules")
    )
    max_prefix_length = rules.agg(F.max(F.length("model_prefix"))).scalar()
    models = (
        raw.groupBy("model")
        .agg(*measure_aggs())
        .withColumn("cut", F.least(F.length("model"), max_prefix_length))
    )
    prefix_lengths = models.withColumn(
        "cut", F.explode_outer(F.sequence(F.lit(0), "cut"))
    )
    matches = prefix_lengths.withColumn("model_prefix", F.left("model", "cut")).join(
        rules_by_prefix, "model_prefix", "left"
    )
    best_rule = F.min("rule")
    return (
        matches.groupBy("model", *MEASURES)
        .agg(
            best_rule["rule_id"].alias("rule_id"),
            F.coalesce(best_rule["label"], F.lit(OTHER_BRAND)).alias("label"),
            F.coalesce(F.sum("rules"), F.lit(0)).alias("matching_rules"),
        )
        .select("model", "rule_id", "label", "matching_rules", *MEASURES)
    )


def find_unbranded_models(raw: DataFrame) -> DataFrame:
    """Return models classified as ``Others``, with the brand they would match ignoring whitespace and case."""
    unbranded = raw.where(brand() == OTHER_BRAND)
    per_drive = unbranded.groupBy("model", empty_to_null(SERIAL).alias("drive")).agg(
        *measure_aggs()
    )
    per_model = per_drive.groupBy("model").agg(
        F.count("drive").alias("drives"),
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    return per_model.select(
        "model", likely_brand().alias("likely_brand"), "drives", *MEASURES
    )


def find_serial_variants(raw: DataFrame) -> DataFrame:
    """Return serial numbers that differ from a more frequent one only in case or padding, with their counts.

    All other reports compare serial numbers exactly, so each variant inflates the number of drives by one.
    """
    serial_counts = raw.where(is_non_empty(SERIAL)).groupBy(SERIAL).agg(*measure_aggs())
    serial_counts = storage.materialize(
        serial_counts.withColumn("drive", normalize_serial())
    )
    drives = serial_counts.groupBy("drive").agg(
        most_frequent(SERIAL, "drive_count").alias("usual_serial"),
        F.count("*").alias("spellings"),
    )
    variants = serial_counts.join(drives.where(F.col("spellings") > 1), "drive")
    return variants.where(F.col(SERIAL) != F.col("usual_serial")).select(
        SERIAL, "usual_serial", *MEASURES
    )
