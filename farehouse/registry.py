"""Registry of named queries: functions that take a SparkSession and a folder and return a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from farehouse.learning import queries as learning
from farehouse.models import queries as models
from farehouse.plans import drills, rehearsals
from farehouse.plans import queries as plans
from farehouse.quality import queries as quality
from farehouse.reports import queries as reports
from farehouse.streaming import queries as streaming


def _is_query(name: str, function: Callable, module: ModuleType) -> bool:
    is_public_in_module = (
        function.__module__ == module.__name__ and not name.startswith("_")
    )
    return is_public_in_module and "spark" in inspect.signature(function).parameters


QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        models,
        plans,
        drills,
        rehearsals,
        reports,
        quality,
        streaming,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function) and _is_query(name, function, module)
}
