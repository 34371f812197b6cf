"""Jobs and reports exposed as functions of ``(spark, sf_dir)`` over a directory of input tables.

Plans that write use a fresh directory from ``resolve_output_dir``, then read back and return their
output. Streaming plans replay their table as several micro-batches of a single query. The ``sql``
directory holds independent DuckDB reference queries that the tests compare against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def find_plans() -> dict[str, Plan]:
    """Return all plans by name, discovered from the public functions of this package's modules."""
    submodules = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    module_names = [submodule.name for submodule in submodules if not submodule.ispkg]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
