"""Persistence for fitted models, so that later batches of a corpus are scored exactly like the first.

A model is stored as a small Parquet table with one row per field, at any path Spark can write to. It
contains only NumPy arrays and JSON, so loading it never executes code.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import fields, is_dataclass
from io import BytesIO
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def _serialise(value: Any, name: str) -> Iterator[dict[str, str | bytes]]:
    if is_dataclass(value):
        for field in fields(value):
            yield from _serialise(getattr(value, field.name), f"{name}.{field.name}")
    elif isinstance(value, np.ndarray):
        np.save(buffer := BytesIO(), value, allow_pickle=False)
        yield {"name": name, "data": buffer.getvalue()}
    else:
        yield {
            "name": name,
            "data": json.dumps(value, default=pa.Array.to_pylist).encode(),
        }


def _deserialise(target_type: Any, name: str, payloads: Mapping[str, bytes]) -> Any:
    if is_dataclass(target_type):
        return target_type(
            *(
                _deserialise(field.type, f"{name}.{field.name}", payloads)
                for field in fields(target_type)
            )
        )
    if name not in payloads:
        raise ValueError(f"The stored model has no {name}")
    if target_type is np.ndarray:
        return np.load(BytesIO(payloads[name]), allow_pickle=False)
    value = json.loads(payloads[name])
    return (
        pa.array(value, pa.string()) if target_type is pa.Array else target_type(value)
    )


class StoredModel:
    """Mixin that adds ``save`` and ``load`` to a dataclass.

    Fields may be numbers, NumPy arrays, tuples or Arrow arrays of strings, or nested dataclasses of these types.
    """

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path``, which must not already exist."""
        spark.createDataFrame(
            pa.Table.from_pylist(list(_serialise(self, type(self).__name__)))
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``. Raises ``ValueError`` if it was saved by a different class."""
        return _deserialise(
            cls,
            cls.__name__,
            dict(spark.read.parquet(path).select("name", "data").collect()),
        )
