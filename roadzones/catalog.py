"""Query discovery. A query is a function that takes a session and a data directory and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadzones import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _is_query_function(name: str, func: Callable) -> bool:
    required_params = [
        p.name
        for p in inspect.signature(func).parameters.values()
        if p.default is p.empty
    ]
    return required_params == ["spark", "data_dir"] and not name.startswith(
        ("_", "read_")
    )


def discover_queries() -> dict[str, Query]:
    queries = {}
    for package in (plans, streaming, models):
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(info.name), inspect.isfunction
            )
            queries |= {
                name: f
                for name, f in functions
                if f.__module__ == info.name and _is_query_function(name, f)
            }
    return dict(sorted(queries.items()))
