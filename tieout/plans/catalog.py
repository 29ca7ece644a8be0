"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tieout.plans import (
    evaluation,
    learning,
    matching,
    profiling,
    reporting,
    seeding,
    steps,
    streams,
    texts,
    triage,
    upkeep,
    uploads,
)

MODULES = (
    reporting,
    uploads,
    seeding,
    matching,
    texts,
    evaluation,
    triage,
    profiling,
    upkeep,
    learning,
    streams,
    steps,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
