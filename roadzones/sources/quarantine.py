"""Helpers for quarantining invalid rows. A row is invalid if its ``reason`` column is not NULL."""

from pyspark.sql import DataFrame

from roadzones.runtime import concurrently, new_folder, store


def filter_valid_rows(df: DataFrame) -> DataFrame:
    return df.filter("reason IS NULL").drop("reason")


def rejected(df: DataFrame) -> DataFrame:
    return df.filter("reason IS NOT NULL")


def stage_by_reason(df: DataFrame) -> DataFrame:
    """Stage ``df`` partitioned by ``reason``, so valid and invalid rows can be read separately."""
    return store(df, new_folder(df.sparkSession, "verdicts"), ("reason",))


def quarantine(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``folder/quarantine`` table with the invalid rows, and return the valid rows."""
    store(rejected(df), f"{folder}/quarantine")
    return filter_valid_rows(df)


def store_valid_rows(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Compute ``df`` once, quarantine the invalid rows and write the valid rows to ``folder/name``."""
    df = stage_by_reason(df)
    valid_rows, _ = concurrently(
        df.sparkSession,
        lambda: store(filter_valid_rows(df), f"{folder}/{name}"),
        lambda: quarantine(df, folder),
    )
    return valid_rows
