"""Score travel destinations with Spark using exchange rates, flight quotes and climate records."""

__version__ = "0.1.0"
