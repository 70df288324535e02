"""Derive partition columns from collector file paths: ``yyyy/MM/yyyyMMdd/<query group>/<file>``."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.evaluation import evaluate_once
from stopclock.functions.moments import folder_day_to_feed_date
from stopclock.operators.timetable import with_date

# The cutoff for a day's folder is 03:00 UTC on the following day.
CUTOFF_SECONDS_AFTER_MIDNIGHT = 27 * 60 * 60


def with_folder_columns(df: DataFrame) -> DataFrame:
    """Add ``folder_day`` and ``lines_query_group`` as strings from the path; null if it is too short."""
    split_df = df.withColumn("_pieces", evaluate_once(F.split("file_path", "/", 5)))
    folder_columns = {
        "folder_day": F.get("_pieces", 2),
        "lines_query_group": F.get("_pieces", 3),
    }
    return split_df.withColumns(folder_columns).drop("_pieces")


def with_folder_date(df: DataFrame) -> DataFrame:
    """Add ``folder_date``, parsed from ``folder_day``; null if the folder name is not a valid date."""
    date_text_df = df.withColumn(
        "_date_text", folder_day_to_feed_date(F.col("folder_day"))
    )
    return with_date(date_text_df, "_date_text", "folder_date").drop("_date_text")


def day_cutoff_time(date_column: str) -> Column:
    """Return the cutoff, in epoch seconds, from which a file for that date counts as late-arriving."""
    return (
        F.unix_date(date_column).cast("long") * 24 * 60 * 60
        + CUTOFF_SECONDS_AFTER_MIDNIGHT
    )


def last_closed_day(now_unix: int) -> date:
    """Return the latest date whose cutoff is at or before ``now_unix``."""
    return date(1970, 1, 1) + timedelta(
        seconds=now_unix - CUTOFF_SECONDS_AFTER_MIDNIGHT
    )


def filter_by_folder_days(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Keep rows whose source folder is for one of ``days``."""
    folder_days = [f"{day:%Y%m%d}" for day in days]
    # The looser substring predicate is pushed down to Parquet, whose dictionary filter can skip row groups.
    pushdown_filters = (
        F.col("file_path").contains(f"/{folder_day}") for folder_day in folder_days
    )
    return df.filter(
        reduce(or_, pushdown_filters, F.lit(False))
        & F.get(F.split("file_path", "/", 4), 2).isin(folder_days)
    )
