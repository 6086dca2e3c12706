"""Registry that maps job names to functions for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quadbyte.plans import (
    creation,
    exports,
    file_statistics,
    files,
    integrity,
    maintenance,
    reports,
    streams,
    value_statistics,
    values,
)

_MODULES = (
    creation,
    files,
    values,
    exports,
    maintenance,
    reports,
    integrity,
    file_statistics,
    value_statistics,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
