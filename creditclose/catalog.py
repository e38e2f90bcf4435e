"""Job registry. A job is a public function whose first parameters are ``spark, data``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from creditclose.audits import inputs, keys, lookups, reviews, tie_out
from creditclose.history import master, migration, movements, renumbering, timelines
from creditclose.jobs import month_end, patches, periods, sheets, steps, updates
from creditclose.models import anomalies, imputation, linkage, review_risk, segments
from creditclose.monitors import feeds
from creditclose.reports import portfolio, review_effort
from creditclose.streaming import ledger as ledger_streams
from creditclose.streaming import reviews as review_streams
from creditclose.streaming import sheets as sheet_streams

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data"]
    }


JOB_GROUPS = {
    "Month-end close": _discover_jobs(month_end, updates, periods, sheets, patches),
    "Audits": _discover_jobs(inputs, tie_out, keys, lookups, reviews),
    "Reports": _discover_jobs(portfolio, review_effort),
    "History": _discover_jobs(timelines, renumbering, movements, migration, master),
    "Feed monitors": _discover_jobs(feeds),
    "Streams": _discover_jobs(review_streams, ledger_streams, sheet_streams),
    "Models": _discover_jobs(imputation, review_risk, segments, anomalies, linkage),
    "Single steps of the close": _discover_jobs(steps),
}

JOBS = {name: job for group in JOB_GROUPS.values() for name, job in group.items()}


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
