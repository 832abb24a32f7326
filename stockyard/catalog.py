"""Registry of all runnable jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stockyard.plans import (
    activity,
    alerts,
    anomalies,
    logs,
    messages,
    metrics,
    orders,
    stock,
    storage,
    warehouse,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        messages,
        storage,
        anomalies,
        activity,
        warehouse,
        metrics,
        logs,
        alerts,
        stock,
        orders,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
