"""Discovery of the queries and jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from slowfleet import jobs, plans, streaming

# The name of an entry point's second parameter identifies the type of input directory it reads.
EXPORTED_TABLES = "input_dir"
RAW_FILES = ("log_dir", "plan_dir", "archive_dir")


def discover_entry_points(
    *input_param_names: str,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take `spark` followed by one of `input_param_names`, keyed by name."""
    return {
        name: function
        for module in _iter_modules(plans, jobs, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2]
        in [["spark", param] for param in input_param_names]
    }


def _iter_modules(*packages: ModuleType) -> Iterator[ModuleType]:
    for package in packages:
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)
