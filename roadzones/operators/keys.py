"""Primary key validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count


class KeyViolation(ValueError):
    """Raised when a key column contains NULL or duplicate values."""


def find_key_violations(
    df: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the NULL or duplicate values of ``key``, with their row count in ``n_rows``."""
    counts = df.groupBy(*within, key).agg(count("*").alias("n_rows"))
    return counts.filter(col(key).isNull() | (col("n_rows") > 1))


def require_unique_key(df: DataFrame, key: str, within: Sequence[str] = ()) -> None:
    """Raise ``KeyViolation``, with a few examples, unless ``key`` is non-null and unique."""
    examples = find_key_violations(df, key, within).orderBy(*within, key).take(3)
    if examples:
        raise KeyViolation(
            f"{key} must be filled and unique, but found {[row.asDict() for row in examples]}"
        )
