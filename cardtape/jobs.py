"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from cardtape.plans import (
    capture,
    cards,
    chains,
    challenges,
    databases,
    fodder,
    indexes,
    layout,
    loading,
    modelling,
    publishing,
    refresh,
    serving,
    upkeep,
)
from cardtape.streaming import ingest, monitors

_MODULES = (
    capture,
    loading,
    databases,
    indexes,
    publishing,
    serving,
    refresh,
    chains,
    fodder,
    cards,
    challenges,
    upkeep,
    layout,
    modelling,
    ingest,
    monitors,
)


def _is_job(name: str, member: object, folder: str) -> bool:
    """Check for a public function that takes `spark` and a directory and returns a DataFrame."""
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    leading_params = list(signature.parameters)[:2]
    return (
        leading_params == ["spark", folder] and signature.return_annotation is DataFrame
    )


def discover_jobs(
    *modules: ModuleType, folder: str = "data_dir"
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(name, member, folder) and member.__module__ == module.__name__
    }


JOBS = discover_jobs(*_MODULES)

# These jobs need no input tables. They operate on an output directory or a database.
FOLDER_JOBS = discover_jobs(*_MODULES, folder="out_dir")
