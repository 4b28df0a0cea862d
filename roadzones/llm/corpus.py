"""Corpus tables. Each is stored in a data directory as ``<name>.parquet`` and may have additional columns.

* ``documents``: ``doc_id bigint, text string, lang string, source string``
* ``labels``: ``doc_id bigint, toxic int``
* ``embeddings``: ``vec_id bigint, embedding array<float>``
* ``conversations``: ``conv_id bigint, turn bigint, role string, text string``
"""

from pyspark.sql import DataFrame, SparkSession

from roadzones.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(spark, data_dir, name))
