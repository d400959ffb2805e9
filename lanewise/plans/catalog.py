"""Registry of reports by name, used by the CLI."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from lanewise.plans import (
    forecasts,
    geography,
    live,
    loading,
    modelling,
    preparation,
    quality,
    sensors,
    speeds,
    spread,
    traffic,
)

_REPORT_MODULES = (
    loading,
    preparation,
    quality,
    sensors,
    traffic,
    speeds,
    spread,
    geography,
    modelling,
    forecasts,
    live,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _REPORT_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}


def get_report_sql(name: str) -> str | None:
    """Return the report's DuckDB reference query, or None if it has none."""
    return getattr(sys.modules[REPORTS[name].__module__], f"{name.upper()}_SQL", None)
