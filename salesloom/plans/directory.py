"""Discovery of the built-in jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from salesloom import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that require only `spark` and `data_dir`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if (
                function.__module__ == module_info.name
                and not name.startswith("_")
                and required == ["spark", "data_dir"]
            ):
                jobs[name] = function
    return jobs
