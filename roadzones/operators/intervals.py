"""Set operations on intervals along lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, row_number

from roadzones.functions.geometry import EPSILON, double


def _max_preceding_end(keys: Sequence[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("from_m", "to_m")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max("to_m").over(preceding_window)


def premerge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge intervals that share a marker, using partial aggregation before the shuffle.

    An interval's marker is its first multiple of the largest power of two that fits into it. However
    many intervals overlap on a line, about one per marker remains for the downstream window function.
    """
    spacing = f"pow(2, floor(log2(greatest(to_m - from_m, {EPSILON}))))"
    marker = expr(f"ceil(from_m / {spacing}) * {spacing}").alias("_marker")
    bounds = F.min("from_m").alias("from_m"), F.max("to_m").alias("to_m")
    return intervals.groupBy(*keys, marker).agg(*bounds).drop("_marker")


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or touching intervals per key. Other columns come from the first interval of each run."""
    ordered_window = Window.partitionBy(*keys).orderBy("from_m", "to_m")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        intervals.withColumns(
            {
                "_reached": _max_preceding_end(keys),
                "_last": F.max("to_m").over(unbounded_window),
            }
        )
        .filter(f"_reached IS NULL OR from_m - _reached > {EPSILON}")
        .withColumn("to_m", coalesce(lead("_reached").over(ordered_window), "_last"))
        .drop("_reached", "_last")
    )


def union_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``merge_intervals``, but pre-aggregates to handle keys with many overlapping intervals."""
    return merge_intervals(premerge_intervals(intervals, keys), keys)


def find_interval_gaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the gaps between each key's intervals. Other columns come from the interval after the gap."""
    return (
        intervals.withColumn("_reached", _max_preceding_end(keys))
        .filter(f"from_m - _reached > {EPSILON}")
        .withColumns({"to_m": col("from_m"), "from_m": col("_reached")})
        .drop("_reached")
    )


def has_length() -> Column:
    """Check whether an interval is longer than ``EPSILON``."""
    return expr(f"to_m - from_m > {EPSILON}")


def number_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop zero-length intervals and add ``piece_no``, a 1-based row number per key."""
    ordered_window = Window.partitionBy(*keys).orderBy("from_m")
    return intervals.filter(has_length()).withColumn(
        "piece_no", row_number().over(ordered_window)
    )


def explode_sections(
    intervals: DataFrame, section_m: float, padding_m: float = 0.0
) -> DataFrame:
    """Return one row per interval and ``section`` of its line within ``padding_m`` of it.

    Sections allow a very long line to be processed by many tasks in parallel.
    """
    size = double(section_m)
    padding = double(padding_m)
    sections = f"sequence(floor((from_m - {padding}) / {size}), floor((to_m + {padding}) / {size}))"
    return intervals.selectExpr("*", f"explode({sections}) AS section")
