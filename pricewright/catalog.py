"""Job registry: the public functions of the `plans` modules, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pricewright.plans import (
    exports,
    feeds,
    lake,
    ledger,
    loads,
    modelling,
    pages,
    prices,
    publications,
    returns,
    runs,
    streams,
)

Job = Callable[..., DataFrame]

_MODULES = (
    runs,
    loads,
    lake,
    exports,
    feeds,
    pages,
    prices,
    returns,
    publications,
    ledger,
    modelling,
    streams,
)


def discover_jobs() -> dict[str, Job]:
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
