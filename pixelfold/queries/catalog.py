"""Registry of the named queries available from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pixelfold.queries import (
    datasets,
    ensembles,
    histories,
    inference,
    losses,
    pictures,
    streams,
    training,
    validation,
)

MODULES = (
    datasets,
    pictures,
    training,
    losses,
    validation,
    histories,
    inference,
    ensembles,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
