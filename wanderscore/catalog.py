"""Registry of the jobs and reports that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wanderscore.models import queries as model_queries
from wanderscore.plans.climate import queries as climate_queries
from wanderscore.plans.daily_run import daily_run
from wanderscore.plans.exchange import queries as exchange_queries
from wanderscore.plans.exchange import steps as exchange_steps
from wanderscore.plans.flights import queries as flight_queries
from wanderscore.plans.flights import steps as flight_steps
from wanderscore.plans.mirror import sync_mirror
from wanderscore.plans.places import queries as place_queries
from wanderscore.plans.places import steps as place_steps
from wanderscore.plans.service import service_run
from wanderscore.plans.weather import queries as weather_queries
from wanderscore.plans.weather import steps as weather_steps
from wanderscore.streaming import queries as stream_queries

# A query takes a SparkSession and an input location, plus optional keyword arguments.
Query = Callable[..., DataFrame]


def _get_module_queries(module: ModuleType) -> list[Query]:
    return [
        member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    ]


SECTIONS: dict[str, list[Query]] = {
    "Everything": [daily_run, service_run, sync_mirror],
    "Exchange rates": _get_module_queries(exchange_queries),
    "Flights": _get_module_queries(flight_queries),
    "Climate": _get_module_queries(climate_queries),
    "Weather": _get_module_queries(weather_queries),
    "Places": _get_module_queries(place_queries),
    "Streams": _get_module_queries(stream_queries),
    "Models": _get_module_queries(model_queries),
    "Stages of the exchange job": _get_module_queries(exchange_steps),
    "Stages of the flight job": _get_module_queries(flight_steps),
    "Stages of the weather jobs": _get_module_queries(weather_steps),
    "Stages of the place job": _get_module_queries(place_steps),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for section in SECTIONS.values() for query in section
}
