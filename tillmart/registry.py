"""Discovery of query functions for lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from itertools import chain

from pyspark.sql import DataFrame

from tillmart import plans, streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the sales jobs' ``queries`` modules, keyed by name. Each takes ``(spark, data_dir)``."""
    queries = {}
    for module_info in chain(
        *(
            pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
            for package in (plans, streaming)
        )
    ):
        if module_info.name.endswith(".queries"):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    queries[name] = function
    return queries
