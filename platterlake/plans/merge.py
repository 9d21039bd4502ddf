"""Merge source CSV files, standalone or in quarterly archives, into one CSV dataset.

The output has the union of all columns, aligned by name, and records the source of each row. Every record
is included exactly once, so any duplicates in the output come from the source data.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from platterlake.sources import archives, storage
from platterlake.sources.csv_folders import write_csv
from platterlake.sources.csv_ranges import survey_files
from platterlake.sources.files import filter_data_files, list_files


def merge_archives(
    spark: SparkSession,
    source: str,
    target: str,
    years: Sequence[int] = (2019,),
    quarters: Sequence[int] = (1,),
    *,
    members: str | None = None,
    files: int | None = None,
) -> None:
    """Overwrite ``target`` with the records of the archives under ``source`` for the given years and quarters.

    Fails, leaving ``target`` unchanged, if a selected archive is unreadable or none contains a CSV file.
    ``members`` filters archive members by name with a SQL LIKE pattern, such as ``%2019-03-__.csv``.
    ``files`` sets the requested number of output files.
    """
    storage.validate_no_path_overlap(spark, source, target)
    selected_archives_df = archives.filter_by_quarters(
        list_files(spark, source), years, quarters
    )
    with storage.scratch_folder(spark, "survey") as scratch_dir:
        scan_result = archives.survey(selected_archives_df, scratch_dir)
        scan_result.require_intact()
        delivery = (
            scan_result.delivery.where(F.col("member").like(members))
            if members
            else scan_result.delivery
        )
        delivery.require_files(f"the chosen archives of {source}")
        write_csv(delivery.records(), target, files=files)


def merge_folder(
    spark: SparkSession, source: str, target: str, *, files: int | None = None
) -> None:
    """Overwrite ``target`` with the records of every CSV file found recursively under ``source``.

    Fails, leaving ``target`` unchanged, if there are no CSV files.
    """
    storage.validate_no_path_overlap(spark, source, target)
    with storage.scratch_folder(spark, "survey") as scratch_dir:
        delivery = survey_files(
            filter_data_files(list_files(spark, source)), scratch_dir
        )
        delivery.require_files(source)
        write_csv(delivery.records(), target, files=files)
