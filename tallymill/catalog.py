"""Job registry. A job is a public function in a ``jobs`` module that takes a session and a source directory."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from tallymill.plans.studies import STUDIES

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by qualified name, such as ``web.product_funnel``."""
    packages = [
        "sources",
        "plans",
        *[f"domains.{domain}" for domain in STUDIES],
        "streaming",
    ]
    return {
        f"{package.removeprefix('domains.')}.{name}": job
        for package in packages
        for name, job in get_module_jobs(
            import_module(f"tallymill.{package}.jobs")
        ).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
