"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from curbflow.plans import (
    application,
    cells,
    dollars,
    feed,
    learning,
    logs,
    rides,
    sessions,
    tracks,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        feed,
        logs,
        cells,
        dollars,
        application,
        sessions,
        rides,
        tracks,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
