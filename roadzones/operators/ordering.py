"""Row numbering and lag/lead operations that scale to groups of any size.

A window function sorts each group in a single task. Here rows are range-partitioned into *slices*
instead, so a large group spans many partitions. Each slice is processed independently, and only one
summary row per group and slice passes through a group-wide window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from roadzones.runtime import materialize

# Bits dropped in each pass of the median search. A pass sorts at most about a million counts.
_MEDIAN_SHIFTS = (40, 20, 0)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, plus ``extra_aggs`` over all the key's rows.

    Rows that tie on ``order_by`` must be exact duplicates. Using an aggregation reduces rows before
    the shuffle and lets Spark prune unused columns.
    """
    latest_values = (
        max_by(name, order_by).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*latest_values, *extra_aggs)


def sort_into_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Sort globally and materialize each row's partition ID (``slice``) and increasing row ID (``slot``)."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return materialize(
        sorted_df.withColumns(
            {"slice": spark_partition_id(), "slot": monotonically_increasing_id()}
        )
    )


def _slice_row_offset(keys: Sequence[str]) -> Column:
    return F.sum("_rows").over(Window.partitionBy(*keys).orderBy("slice")) - col(
        "_rows"
    )


def assign_ids(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = (), name: str = "id"
) -> DataFrame:
    """Assign sequential IDs 1..N sorted by ``order_by``, restarting for each value of ``within``."""
    sliced_df = sort_into_slices(df, within, order_by)
    slice_stats = sliced_df.groupBy(*within, "slice").agg(
        count("*").alias("_rows"), F.min("slot").alias("_first")
    )
    if within:
        offsets = slice_stats.select(
            *within,
            "slice",
            (_slice_row_offset(within) + 1 - col("_first")).alias("_shift"),
        )
        return sliced_df.join(offsets, [*within, "slice"]).select(
            *df.columns, expr("slot + _shift").alias(name)
        )

    # With one summary row per partition, the offsets can be inlined in the plan to avoid a shuffle.
    stats_by_slice = {
        slice_id: (row_count, first_slot)
        for slice_id, row_count, first_slot in slice_stats.collect()
    }
    offsets, next_id = [], 1
    for slice_id in range(max(stats_by_slice, default=0) + 1):
        row_count, first_slot = stats_by_slice.get(slice_id, (0, 0))
        offsets.append(f"{next_id - first_slot}L")
        next_id += row_count
    return sliced_df.selectExpr(
        *df.columns, f"slot + array({', '.join(offsets)})[slice] AS {name}"
    )


def with_row_number(sliced_df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add a 1-based row number per key. ``sliced_df`` must come from ``sort_into_slices`` and may be filtered."""
    slice_counts = sliced_df.groupBy(*keys, "slice").agg(count("*").alias("_rows"))
    offsets = slice_counts.select(
        *keys, "slice", _slice_row_offset(keys).alias("_before")
    )
    local_row_number = row_number().over(
        Window.partitionBy(*keys, "slice").orderBy("slot")
    )
    return (
        sliced_df.join(offsets, [*keys, "slice"])
        .withColumn(name, col("_before") + local_row_number)
        .drop("_before")
    )


def with_adjacent_value(
    sliced_df: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    ahead: bool = False,
) -> DataFrame:
    """Add ``value`` from the key's previous row (lag), or its next row if ``ahead`` (lead); NULL if there is none.

    ``sliced_df`` must come from ``sort_into_slices`` and may be filtered. ``value`` must be non-null,
    so wrap nullable values in a struct.
    """
    offset_fn, boundary_agg = (lead, min_by) if ahead else (lag, max_by)
    boundary_values = sliced_df.groupBy(*keys, "slice").agg(
        boundary_agg(value, "slot").alias("_border")
    )
    adjacent_values = boundary_values.withColumn(
        "_border", offset_fn("_border").over(Window.partitionBy(*keys).orderBy("slice"))
    )
    local_value = offset_fn(value).over(
        Window.partitionBy(*keys, "slice").orderBy("slot")
    )
    return (
        sliced_df.join(adjacent_values, [*keys, "slice"])
        .withColumn(name, coalesce(local_value, "_border"))
        .drop("_border")
    )


def lower_median(counts: DataFrame, key: str) -> DataFrame:
    """Compute the exact lower ``median`` per key of the integer column ``value``, with frequencies in ``weight``.

    A histogram of the leading bits locates the bucket containing the median, and the next pass searches
    only that bucket, so a key's full set of values is never collected or sorted.
    """
    key_window = Window.partitionBy(key)
    medians, previous_shift = None, None
    for shift in _MEDIAN_SHIFTS:
        bucket = shiftright("value", shift).alias("bucket")
        if medians is None:
            buckets = counts.groupBy(key, bucket).agg(F.sum("weight").alias("weight"))
            buckets = buckets.withColumn(
                "rank", shiftright(F.sum("weight").over(key_window) + 1, 1)
            )
        else:
            candidates = counts.withColumn(
                "median", shiftright("value", previous_shift)
            ).join(medians, [key, "median"])
            buckets = candidates.groupBy(key, bucket, "rank").agg(
                F.sum("weight").alias("weight")
            )
        preceding_weight = F.sum("weight").over(key_window.orderBy("bucket")) - col(
            "weight"
        )
        median_buckets = buckets.withColumn(
            "rank", col("rank") - preceding_weight
        ).filter("rank BETWEEN 1 AND weight")
        medians = materialize(
            median_buckets.select(key, col("bucket").alias("median"), "rank")
        )
        previous_shift = shift
    return medians.drop("rank")
