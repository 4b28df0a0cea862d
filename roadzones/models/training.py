"""Train, save, apply and evaluate a binary classifier over categorical feature tokens."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from roadzones.functions import geometry as g
from roadzones.operators.grid import point_cell_key
from roadzones.operators.skew import with_group_totals
from roadzones.runtime import materialize, store

log = logging.getLogger(__name__)

_HASH_BUCKETS = 2**14
_REGULARISATION = 0.001
_MAX_ITERATIONS = 25
# Summation order across tasks is nondeterministic, but only affects digits far beyond this precision.
_DECIMALS = 6


def assign_train_test_split(df: DataFrame, label: Column) -> DataFrame:
    """Add ``label`` and ``subset``. Splitting by source id keeps duplicates of a map feature in the same subset."""
    subset = "CASE WHEN label IS NULL THEN 'unlabelled' WHEN osm_id % 5 = 0 THEN 'test' ELSE 'train' END"
    return df.withColumn("label", label).withColumn("subset", expr(subset))


def token(name: str, value: str) -> str:
    return f"concat('{name}:', coalesce(string({value}), '?'))"


def tag_tokens(*excluded_keys: str) -> str:
    """Build SQL for a key token and a key=value token per tag. Values of tags such as addresses and notes are masked."""
    keys = ", ".join(f"'{key}'" for key in excluded_keys)
    entries = (
        f"filter(coalesce(map_entries(tags), array()), t -> t.key NOT IN ({keys}))"
    )
    pair = "concat(t.key, '=', IF(t.key RLIKE '^(addr|name|note|ref|source)', '*', coalesce(t.value, '')))"
    return f"flatten(transform({entries}, t -> array(t.key, {pair})))"


def with_local_share(df: DataFrame, cell_m: float, *group_cols: str) -> DataFrame:
    """Add ``local_share``: the positive rate of the other training rows with the same ``x, y`` grid cell and ``group_cols``."""
    keyed_df = df.selectExpr(
        "*",
        f"struct({', '.join([point_cell_key('x', 'y', g.double(cell_m)), *group_cols])}) AS _place",
        "int(subset = 'train') AS _known",
        "int(subset = 'train' AND label) AS _yes",
    )
    totals = with_group_totals(
        materialize(keyed_df),
        ["_place"],
        "fid",
        _all=(F.sum, "_known"),
        _all_yes=(F.sum, "_yes"),
    )
    return totals.selectExpr(
        *df.columns, "try_divide(_all_yes - _yes, _all - _known) AS local_share"
    )


def _write_evaluation_report(
    scored_df: DataFrame, counts: dict[tuple[str, bool | None], int], path: str
) -> None:
    n_positive = counts.get(("test", True), 0)
    n_negative = counts.get(("test", False), 0)
    test_df = scored_df.filter("subset = 'test'").selectExpr(
        "double(label) AS label", "p"
    )
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="p").evaluate(test_df)
        if n_positive and n_negative
        else None
    )
    metrics = test_df.agg(
        count("*").alias("n_test"),
        lit(auc).cast("double").alias("auc"),
        expr("avg(double((p >= 0.5) = (label = 1))) AS accuracy"),
        expr("avg(pow(p - label, 2)) AS brier_score"),
    )
    store(metrics, path)
    log.info(
        "Area under the ROC curve on %d test rows: %s (see %s)",
        n_positive + n_negative,
        auc,
        path,
    )


def train_and_score(examples: DataFrame, folder: str) -> DataFrame:
    """Fit on the 'train' rows of ``fid, subset, label, tokens`` and score every row with a probability ``p``.

    The model is saved to ``folder/model`` and reloaded for scoring; metrics on the 'test' rows are written to
    ``folder/quality``. If the training set lacks either class, every ``p`` is 0.5.
    """
    examples = materialize(examples)
    counts = {
        (row.subset, row.label): row["count"]
        for row in examples.groupBy("subset", "label").count().collect()
    }
    if ("train", True) in counts and ("train", False) in counts:
        hashing_tf = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        )
        classifier = LogisticRegression(
            labelCol="target",
            regParam=_REGULARISATION,
            maxIter=_MAX_ITERATIONS,
            standardization=False,
        )
        train_df = examples.filter("subset = 'train'").selectExpr(
            "tokens", "double(label) AS target"
        )
        Pipeline(stages=[hashing_tf, classifier]).fit(
            train_df
        ).write().overwrite().save(f"{folder}/model")
        predictions = PipelineModel.load(f"{folder}/model").transform(examples)
        scored_df = predictions.withColumn(
            "p", F.round(vector_to_array("probability")[1], _DECIMALS)
        )
    else:
        scored_df = examples.withColumn("p", lit(0.5))
    scored_df = materialize(scored_df.select("fid", "subset", "label", "p"))
    _write_evaluation_report(scored_df, counts, f"{folder}/quality")
    return scored_df
