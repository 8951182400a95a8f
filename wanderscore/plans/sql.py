"""DuckDB reference queries that tests use to verify the daily run at the default clock."""

from wanderscore.plans.exchange.sql import EXCHANGE_SUMMARY
from wanderscore.plans.flights.sql import FLIGHT_SUMMARY
from wanderscore.plans.mirror import MIRRORED
from wanderscore.plans.places.sql import SNAPSHOT_SELECT, build_scored_places_sql
from wanderscore.plans.weather.sql import WEATHER_SUMMARY, build_refresh_sql

_ALL_WEATHER = build_refresh_sql(f"FROM weather_history UNION ALL ({WEATHER_SUMMARY})")

DAILY_RUN = (
    build_scored_places_sql(
        exchange=f"(FROM exchange_history UNION ALL ({EXCHANGE_SUMMARY}))",
        flight=f"(FROM flight_price_history UNION ALL ({FLIGHT_SUMMARY}))",
        weather=f"({_ALL_WEATHER})",
    )
    + SNAPSHOT_SELECT
)


def build_mirror_report_sql(added_condition: str) -> str:
    """Build the mirror report query; ``added_condition`` matches the rows the last sync added."""
    return " UNION ALL ".join(f"""
SELECT '{spec.name}' AS table_name, coalesce(strftime(write_date, '%Y-%m'), 'none') AS write_month,
    count(*) AS n_rows, count(*) FILTER ({added_condition}) AS n_added,
    {" + ".join(f"count({name})" for name in spec.schema.names)} AS n_values,
    max(write_date) AS last_write
FROM {spec.name} GROUP BY ALL""" for spec in MIRRORED)


SYNC_MIRROR = build_mirror_report_sql("true")
