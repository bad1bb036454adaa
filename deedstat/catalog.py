"""Catalog of available analyses, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deedstat import plans

Analysis = Callable[[SparkSession, str], DataFrame]


def discover_analyses() -> dict[str, Analysis]:
    """Find all public ``(spark, data_dir) -> DataFrame`` functions in ``deedstat.plans``."""
    analyses = {}
    for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if info.name.endswith("_sql"):
            continue
        module = importlib.import_module(info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                function.__module__ == info.name
                and name[0] != "_"
                and _is_analysis(function)
            ):
                analyses[name] = function
    return dict(sorted(analyses.items()))


def _is_analysis(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_expected_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_expected_params and signature.return_annotation is DataFrame
