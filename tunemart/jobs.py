"""Registry of all jobs that run on a dataset folder, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunemart.analytics import queries as analytics
from tunemart.models import queries as models
from tunemart.plans import queries as plans
from tunemart.quality import queries as quality
from tunemart.streaming import queries as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: member
    for module in (plans, quality, analytics, streaming, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
