"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from ledgercast import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find every function in this package that takes ``spark, source, settings`` and returns a DataFrame."""
    modules = (
        import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if _is_job(job)
    }


def _is_job(candidate: object) -> bool:
    if not inspect.isfunction(candidate):
        return False
    signature = inspect.signature(candidate)
    has_job_parameters = list(signature.parameters)[:3] == [
        "spark",
        "source",
        "settings",
    ]
    return has_job_parameters and signature.return_annotation == "DataFrame"
