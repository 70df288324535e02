"""Every query and job by name, for the command line and for tests that cover them all."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "streaming",
    "marts",
    "dashboard",
    "collection",
    "history",
    "analysis",
    "models",
)

Query = Callable[..., DataFrame]
"""A function of a session, a folder of input tables and any options of its own."""


def get_package_queries(package: str) -> dict[str, Query]:
    """The public functions of a package's ``queries`` module."""
    module = import_module(f"stopclock.{package}.queries")
    functions = {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
    }
    return {
        name: each
        for name, each in functions.items()
        if each.__module__ == module.__name__ and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """The queries and jobs of all packages."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
