"""Registry of built-in jobs, looked up by name by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spendtrace.plans import (
    attribution,
    audiences,
    audits,
    conversions,
    costs,
    identity,
    intake,
    predictions,
    report,
    returns,
    stages,
)
from spendtrace.streaming import ad_costs, leads, totals, visitors

_JOB_MODULES = (
    report,
    intake,
    conversions,
    costs,
    audits,
    attribution,
    returns,
    identity,
    audiences,
    predictions,
    leads,
    totals,
    ad_costs,
    visitors,
    stages,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return, by name, the job modules' public functions whose first two parameters are `spark` and `data_dir`."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
