"""Salted joins and aggregations that distribute skewed keys across many tasks."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count_if, lit, pmod, xxhash64

from roadzones.runtime import stage

ROWS_PER_SALT = 2000
SAMPLE_FRACTION = 0.02

_TOTAL_SALTS = 256


def sampled(df: DataFrame) -> DataFrame:
    return df.sample(SAMPLE_FRACTION, seed=0)


def find_hot_keys(
    keys: Sequence[str], left: DataFrame, right: DataFrame
) -> DataFrame | None:
    """Return all hot keys on either ``sampled`` side of a join, or None if there are none.

    Each row has the key hash ``_hot`` and the salt bucket counts ``_parts0`` and ``_parts1`` for the two sides.
    The result is staged, so Spark knows its size and broadcasts it only if it is small. Sampling affects
    only the partitioning, never the join result.
    """
    hashed = (
        df.select(lit(side).alias("side"), xxhash64(*keys).alias("_hot"))
        for side, df in enumerate((left, right))
    )
    salt_counts = (
        ceil(count_if(F.col("side") == side) / (SAMPLE_FRACTION * ROWS_PER_SALT))
        for side in (0, 1)
    )
    key_stats = (
        reduce(DataFrame.union, hashed)
        .groupBy("_hot")
        .agg(*(count.alias(f"_parts{side}") for side, count in enumerate(salt_counts)))
    )
    hot = key_stats.filter("_parts0 > 2 OR _parts1 > 2")
    return None if hot.isEmpty() else stage(hot)


def salt_join_inputs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot: DataFrame | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both salted inputs and their join keys.

    Rows with ``hot`` keys are hashed into their own side's salt buckets and replicated across the other side's.
    """
    if hot is None:
        return left, right, list(keys)
    salted_keys = [*keys, "_salt0", "_salt1"]

    def add_salt(df: DataFrame, side: int) -> DataFrame:
        with_salt_counts = df.withColumn("_hot", xxhash64(*keys)).join(
            hot, "_hot", "left"
        )
        salt_expr = f"pmod(xxhash64({', '.join(hashable_columns(df))}), greatest(_parts{side}, 1)) AS _salt{side}"
        replicate_expr = f"explode(sequence(0L, greatest(_parts{1 - side}, 1) - 1)) AS _salt{1 - side}"
        return repartition_fixed(
            with_salt_counts.selectExpr(*df.columns, salt_expr, replicate_expr),
            *salted_keys,
        )

    return add_salt(left, 0), add_salt(right, 1), salted_keys


def hashable_columns(df: DataFrame) -> list[str]:
    """Return the columns that Spark can hash: those whose type contains no map."""
    return [name for name, dtype in df.dtypes if "map<" not in dtype]


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot: DataFrame | None
) -> DataFrame:
    """Inner join two DataFrames, salting each ``hot`` key to distribute it across many tasks.

    Always uses a sort-merge join, which can spill to disk. Size estimates do not account for ``explode``,
    so they are unreliable for choosing a broadcast join.
    """
    left, right, keys = salt_join_inputs(left, right, keys, hot)
    return left.join(right.hint("merge"), keys).drop("_salt0", "_salt1")


def repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the configured shuffle partition count, set explicitly so AQE does not coalesce small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    row_key: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a whole group into one task.

    Each aggregation is ``(function, input)``, where the function must be able to merge its own partial results,
    like ``sum``, ``min`` and ``max``. ``df`` is read twice, and its keys must be non-null.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(row_key), lit(_TOTAL_SALTS)))
    partials = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggregations.items())
    )
    totals = partials.withColumns(
        {
            name: agg_fn(name).over(Window.partitionBy(*keys))
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")
