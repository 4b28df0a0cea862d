"""Mixing sources to target weights, without sorting any documents.

Each document has a deterministic sampling hash of its id (``draw``). A source contributes all its documents
for a whole number of passes, plus one more copy of those whose hash is below a *threshold*. The threshold
is found from a histogram of size over the leading bits of the hash: only the bucket in which the budget
runs out is refined, using the next bits. Multiple budgets share the first histogram, and their mixes are
nested: a smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat_ws,
    conv,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    md5,
    regexp_count,
    shiftright,
    struct,
    when,
)

from roadzones.operators.ordering import assign_ids
from roadzones.runtime import stage

_HASH_BITS = 60
_BUCKET_BITS = 12


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. NULL counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def _sampling_hash(doc_id: Column, seed: int) -> Column:
    hex_digits = md5(concat_ws(":", lit(str(seed)), doc_id.cast("string"))).substr(
        1, _HASH_BITS // 4
    )
    return conv(hex_digits, 16, 10).cast("bigint")


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return df.withColumn("key", struct("source")).drop("source")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to the sources in code point order, NULL last."""
    sources = stage(docs.select("source", isnull("source").alias("unnamed")).distinct())
    weight = lit([float(weight) for weight in cycle])[
        ((col("id") - 1) % len(cycle)).cast("int")
    ]
    return assign_ids(sources, ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def _allocate_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess of capped sources until none exceeds its capacity."""
    capacity = col("source_size") * float(max_repeats)
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = (capacity <= rate * weight) & (weight > 0)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (share * total_size - capped_size) / uncapped_weight)
            <= rate
        ):
            return sources.withColumns(
                {"share": lit(float(share)), "target": least(capacity, rate * weight)}
            )
        rate = next_rate


def _compute_sampling_thresholds(
    hashed_docs: DataFrame, budgets: DataFrame
) -> DataFrame:
    """For each ``key`` and ``share``, find the hash ``threshold`` below which the total size is closest to ``left``."""
    budget_keys = ["key", "share"]
    aggregates = [
        F.sum("size").alias("size"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    ]
    preceding_size = F.sum("size").over(
        Window.partitionBy(*budget_keys).orderBy("bucket")
    ) - col("size")
    boundary = None
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        rows = hashed_docs.withColumn("bucket", shiftright("draw", shift))
        if boundary is None:
            histogram = (
                rows.groupBy("key", "bucket").agg(*aggregates).join(budgets, "key")
            )
        else:
            parents = boundary.select(
                *budget_keys, "left", col("bucket").alias("parent")
            )
            boundary_rows = rows.withColumn(
                "parent", shiftright("bucket", _BUCKET_BITS)
            ).join(parents, ["key", "parent"])
            histogram = boundary_rows.groupBy(*budget_keys, "left", "bucket").agg(
                *aggregates
            )
        boundary = stage(
            histogram.withColumn("left", col("left") - preceding_size).filter(
                "left >= 0 AND left < size"
            )
        )
        if boundary.filter("low < high").isEmpty():
            break
    return boundary.select(
        *budget_keys, expr("low + IF(2 * left >= size, 1, 0)").alias("threshold")
    )


class MixPlan:
    """Plans how many times to sample each document so that each source approximates its target size.

    ``doc_sizes`` has ``doc_id, source, size`` and ``weights`` has ``source, weight``. For each of ``shares``, that
    multiple of the total size is allocated to the sources by weight, with at most ``max_repeats`` passes over each.
    A source misses its target by at most half a document. ``plan`` has one row per source and share.

    NULL is treated as a regular source. Sources without a positive weight, or with zero size, are not sampled.
    A NULL size counts as 0. Rows with the same id, including NULL, have the same hash, so they are included or
    excluded together. Empty input gives an empty plan.
    """

    def __init__(
        self,
        doc_sizes: DataFrame,
        weights: DataFrame,
        shares: Sequence[float] = (1.0,),
        max_repeats: int = 1,
        seed: int = 0,
    ):
        self.seed = seed
        size = greatest(col("size").cast("bigint"), lit(0)).alias("size")
        hashed_docs = stage(
            _with_null_safe_key(
                doc_sizes.select(
                    "source", size, _sampling_hash(col("doc_id"), seed).alias("draw")
                )
            )
        )
        weights = _with_null_safe_key(
            weights.groupBy("source").agg(
                F.max("weight").cast("double").alias("weight")
            )
        )
        sources = (
            hashed_docs.groupBy("key")
            .agg(F.sum("size").alias("source_size"))
            .join(weights, "key", "left")
        )
        sources = stage(sources.withColumn("weight", greatest("weight", lit(0.0))))

        targets = reduce(
            DataFrame.union,
            (_allocate_targets(sources, share, max_repeats) for share in set(shares)),
        )
        budgets = targets.withColumns(
            {
                "passes": expr("bigint(round(target)) DIV greatest(source_size, 1)"),
                "left": expr("bigint(round(target)) % greatest(source_size, 1)"),
            }
        )
        thresholds = _compute_sampling_thresholds(
            hashed_docs.filter("size > 0"),
            budgets.filter("left > 0").select("key", "share", "left"),
        )
        plan = budgets.join(thresholds, ["key", "share"], "left").fillna(
            {"threshold": 0}
        )
        self.plan = stage(
            plan.select(
                "key.source",
                "share",
                "weight",
                "source_size",
                "target",
                "passes",
                "threshold",
            )
        )

    def _planned(self, docs: DataFrame, share: float) -> tuple[DataFrame, Column]:
        plan = self.plan
        copies = plan["passes"] + (
            _sampling_hash(docs["doc_id"], self.seed) < plan["threshold"]
        ).cast("int")
        return (
            docs.join(
                plan,
                docs["source"].eqNullSafe(plan["source"]) & (plan["share"] == share),
            ),
            copies,
        )

    def with_copies(self, docs: DataFrame, share: float) -> DataFrame:
        """Add ``source_size``, ``target`` and ``copies`` to each row, replacing any columns with those names."""
        joined, copies = self._planned(docs, share)
        new_columns = {
            "source_size": self.plan["source_size"],
            "target": self.plan["target"],
            "copies": copies,
        }
        doc_columns = (
            docs[f"`{name}`"] for name in docs.columns if name not in new_columns
        )
        return joined.select(
            *doc_columns, *(value.alias(name) for name, value in new_columns.items())
        )

    def take(self, docs: DataFrame, share: float) -> DataFrame:
        """Return the mixed dataset: each row of ``docs``, with all its columns, once per planned copy."""
        joined, copies = self._planned(docs, share)
        rows = joined.select(
            struct(docs["*"]).alias("row"),
            explode(array_repeat(lit(0), copies.cast("int"))),
        )
        return rows.select("row.*")
