"""Tests for the daily run against a database that uses the service's naming conventions."""

import pytest
from wanderscore.plans import sql
from wanderscore.plans.flights.batches import read_latest_batch
from wanderscore.schemas import WEATHER_HISTORY
from wanderscore.sources.database import Database
from wanderscore.sources.locations import read_table


def test_database_str_and_repr_do_not_expose_password():
    # Dummy password for testing only.
    database = Database("jdbc:derby:memory:unused", {"password": "open sesame"})
    assert "sesame" not in f"{database} {database!r}"
