"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from auctionlake import plans, streaming


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that depend only on the input tables."""
    return _discover_jobs("data_dir")


def get_downstream_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that read the output of upstream jobs."""
    return _discover_jobs("out_dir")


@cache
def _discover_jobs(folder: str) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in `plans` and `streaming` that take `spark`, then the parameter named by `folder`."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                first_params = list(inspect.signature(function).parameters)[:2]
                if (
                    first_params == ["spark", folder]
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))
