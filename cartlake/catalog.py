"""Query registry: discovers public functions whose first parameters are ``spark`` and ``data_dir``."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

# Called with a SparkSession and an extracts directory; any further parameters have defaults.
Query = Callable[..., DataFrame]

# The packages whose queries read the marketplace's extracts.
PACKAGES = ("analytics", "layers", "models", "plans", "streaming", "warehouse")


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


def get_query_parameters(query: Query) -> dict[str, object]:
    """Return a query's optional parameters and their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def all_queries() -> dict[str, Query]:
    queries = {}
    for package_name in PACKAGES:
        package = import_module(f"cartlake.{package_name}")
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(inspect.getmembers(import_module(module.name), _is_query))
    return dict(sorted(queries.items()))
