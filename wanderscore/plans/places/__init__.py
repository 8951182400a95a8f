"""Destination scoring from exchange rates, weather and fares, with related reports."""
