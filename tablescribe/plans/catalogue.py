"""Look up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablescribe.plans import (
    dashboard,
    enrichment,
    learning,
    live,
    model_calls,
    raw_log,
    reports,
    speech,
    stores,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Return all plans keyed by name, in pipeline stage order."""
    modules = (
        speech,
        raw_log,
        enrichment,
        streams,
        live,
        stores,
        dashboard,
        reports,
        model_calls,
        learning,
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
