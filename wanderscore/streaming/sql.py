"""DuckDB reference queries that tests use to verify each stream's final output."""

from wanderscore.plans.climate.sql import SCORED_CTE
from wanderscore.plans.exchange.sql import CURRENT_CTE
from wanderscore.plans.flights.sql import LARGE_BATCHES, QUOTES_CTE, build_trips_cte
from wanderscore.plans.places.sql import PLACES
from wanderscore.plans.weather.sql import WEATHER_REFRESH

STREAM_EXCHANGE_SUMMARY = f"""{CURRENT_CTE}
SELECT currency_unit, n_rows, today_rate, week_ago_rate, month_ago_rate, mv5, mv500, score
FROM verdicts"""

_LATEST_LARGE_BATCH = f"{LARGE_BATCHES} ORDER BY max(write_date) DESC NULLS LAST, api_call_id DESC LIMIT 1"

STREAM_FLIGHT_SUMMARY = (
    f"{build_trips_cte(_LATEST_LARGE_BATCH)} SELECT * EXCLUDE (last_write) FROM fares"
)

STREAM_CLIMATE_SCORES = f"""{SCORED_CTE}
SELECT country, state, month_of_year, n_rows, average_monthly_temp AS mean_temp,
    total_monthly_precipitation AS mean_precipitation, score, reason_bad
FROM scored"""

STREAM_WEATHER_REFRESH = f"""
SELECT weather_id, seoul_today, compare_temp_seoul, description FROM ({WEATHER_REFRESH})"""

STREAM_PLACE_SCORES = f"""{PLACES}
SELECT place_id, exchange_score, flight_score, weather_score, score FROM scored"""

STREAM_QUOTE_INTAKE = (
    f"{QUOTES_CTE} SELECT DISTINCT * EXCLUDE (quote_id, write_day) FROM usable"
)

STREAM_LATEST_FARES = f"""{QUOTES_CTE}
SELECT origin, destination, departure, quote_id, write_date, min_price,
    count(*) OVER offer AS n_quotes, min(min_price) OVER offer AS lowest_price
FROM usable WINDOW offer AS (PARTITION BY origin, destination, departure)
QUALIFY row_number() OVER (offer ORDER BY write_date DESC, quote_id DESC) = 1"""

STREAM_FARE_WINDOWS = f"""{QUOTES_CTE}
SELECT window_start, origin, destination, window_start + INTERVAL 7 DAY AS window_end,
    count(*) AS n_quotes, min(min_price) AS lowest_price, avg(min_price) AS mean_price
FROM (SELECT *, (write_day - unnest(range(7))::INT)::TIMESTAMP AS window_start FROM usable)
GROUP BY ALL"""

STREAM_COLLECTOR_SESSIONS = f"""{QUOTES_CTE},
paused AS (
    SELECT *, write_date > lag(write_date) OVER (PARTITION BY api_call_id ORDER BY write_date)
        + INTERVAL 10 MINUTE AS after_pause
    FROM quotes WHERE api_call_id IS NOT NULL AND write_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY api_call_id ORDER BY write_date)
        AS session
    FROM paused
)
SELECT api_call_id, min(write_date) AS first_write, max(write_date) AS last_write,
    count(*) AS n_quotes, count(*) FILTER (coalesce(min_price, 0) <= 0) AS n_unpriced
FROM numbered GROUP BY api_call_id, session"""

STREAM_FARE_DROP_ALERTS = f"""{QUOTES_CTE},
days AS (
    SELECT destination, departure, write_day AS alert_day, min(min_price) AS price
    FROM usable WHERE origin = 'ICN' GROUP BY ALL
)
SELECT d.*, min(e.price) AS previous_low
FROM days d JOIN days e
    ON e.destination = d.destination AND e.departure = d.departure AND e.alert_day < d.alert_day
GROUP BY ALL HAVING 5 * d.price <= 4 * min(e.price)"""
