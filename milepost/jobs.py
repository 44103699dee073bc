"""Registry of all jobs by name, used by the CLI and by schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from milepost.plans import (
    catalog,
    estimates,
    loads,
    maintenance,
    metadata,
    publishing,
    quality,
    refresh,
    reports,
    schemas,
    segments,
    spatial,
    steps,
    travel_times,
    versions,
)
from milepost.streaming import catalog as catalog_streams
from milepost.streaming import labels, roads

_MODULES = (
    catalog,
    loads,
    refresh,
    reports,
    versions,
    segments,
    metadata,
    schemas,
    quality,
    spatial,
    travel_times,
    publishing,
    estimates,
    steps,
    maintenance,
    catalog_streams,
    labels,
    roads,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}
