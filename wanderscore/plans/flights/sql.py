"""DuckDB reference queries that tests compare with the flight results at the default clock."""

from wanderscore.plans.exchange.sql import PARSED_CTE

QUOTES_CTE = """
WITH RECURSIVE quotes AS (
    SELECT quote_id, api_call_id, write_date, query_origin_place AS origin,
        query_destination_place AS destination, quote_first_departure_date AS departure, min_price
    FROM raw_flight_quotes
),
usable AS (
    SELECT *, write_date::DATE AS write_day FROM quotes
    WHERE min_price > 0 AND write_date IS NOT NULL AND origin IS NOT NULL
        AND destination IS NOT NULL AND departure IS NOT NULL
),
batched AS (
    SELECT *, max(write_date) OVER (PARTITION BY api_call_id) AS last_write
    FROM quotes WHERE api_call_id IS NOT NULL
),
newest AS (
    SELECT max(api_call_id) AS api_call_id FROM quotes
    WHERE write_date = (SELECT max(write_date) FROM quotes)
)"""


def build_trips_cte(
    batch_query: str, today: str = "TIMESTAMP '2024-01-31'", stays: str = "7"
) -> str:
    """Build the ``trips`` CTE, which joins the selected batches' outbound and return quotes."""
    return f"""{QUOTES_CTE},
batch AS (SELECT * FROM batched WHERE api_call_id IN ({batch_query})),
trips AS (
    SELECT o.*, r.quote_id AS return_quote_id, r.min_price AS return_price,
        r.departure AS return_departure, o.min_price + r.min_price AS round_trip_price
    FROM (
        SELECT *, unnest([{stays}]) AS stay_days FROM batch
        WHERE destination IS DISTINCT FROM 'ICN' AND write_date > date_trunc('day', last_write)
            AND departure > {today} + INTERVAL 173 DAY AND departure < {today} + INTERVAL 188 DAY
    ) o
    LEFT JOIN batch r ON r.api_call_id = o.api_call_id AND r.origin = o.destination
        AND r.departure = o.departure + to_days(o.stay_days)
    QUALIFY row_number() OVER (
        PARTITION BY o.quote_id ORDER BY r.departure NULLS LAST, r.quote_id
    ) = 1
),
fares AS (
    SELECT destination AS airport_id, api_call_id, last_write, count(*) AS n_trips,
        trunc(min(round_trip_price))::BIGINT AS flight_today_minimum,
        trunc(avg(round_trip_price))::BIGINT AS flight_today_average
    FROM trips WHERE round_trip_price IS NOT NULL GROUP BY ALL
)"""


_LATEST_TRIPS_CTE = build_trips_cte("FROM newest")

LATEST_BATCH = f"{_LATEST_TRIPS_CTE} SELECT * FROM batch"
REQUIRE_MIN_ROWS = f"{LATEST_BATCH} QUALIFY count(*) OVER () >= 30"
OUTBOUND_LEGS = f"{LATEST_BATCH} WHERE destination IS DISTINCT FROM 'ICN'"
LATEST_DAY_ROWS = f"{LATEST_BATCH} WHERE write_date > date_trunc('day', last_write)"
DEPARTURE_WINDOW = (
    f"{LATEST_BATCH} WHERE departure > '2024-07-22' AND departure < '2024-08-06'"
)
PAIR_ROUND_TRIPS = f"""{_LATEST_TRIPS_CTE}
SELECT quote_id, destination, min_price, return_quote_id, return_price, round_trip_price
FROM trips"""
DROP_INCOMPLETE = f"{PAIR_ROUND_TRIPS} WHERE round_trip_price IS NOT NULL"
FARE_STATS = (
    f"{_LATEST_TRIPS_CTE} SELECT * EXCLUDE (api_call_id, last_write) FROM fares"
)
DAY_FLOOR = f"""{QUOTES_CTE}
SELECT quote_id, write_date, write_date::DATE::TIMESTAMP AS midnight FROM quotes"""
SHIFT_DAYS = f"""{QUOTES_CTE}
SELECT quote_id, departure, departure + INTERVAL 7 DAY AS return_departure FROM quotes"""
FORMAT_TIMESTAMP = f"""{QUOTES_CTE}
SELECT quote_id, strftime(departure, '%Y-%m-%d %H:%M:%S') AS departure_label FROM quotes"""

FLIGHT_SUMMARY = f"""{_LATEST_TRIPS_CTE}
SELECT
    printf('flightPrice_%04d_20240131093000', row_number() OVER (ORDER BY airport_id))
        AS flight_price_id,
    airport_id, flight_today_minimum, flight_today_average, NULL::VARCHAR AS flight_price_title,
    printf('지금의 최저가는 %d원, 평균 가격은 %d원이에요', flight_today_minimum, flight_today_average)
        AS flight_price_description,
    100::BIGINT AS score,
    TIMESTAMP '2024-01-31 09:30:00' AS created, TIMESTAMP '2024-01-31' AS date_to_show
FROM fares"""
FARE_DESCRIPTION = (
    f"SELECT airport_id, flight_price_description FROM ({FLIGHT_SUMMARY})"
)
WITH_CONSTANTS = f"SELECT airport_id, flight_price_title, score FROM ({FLIGHT_SUMMARY})"

ROUND_TRIP_PAIRS = f"""{_LATEST_TRIPS_CTE}
SELECT quote_id, destination AS target_airport, return_quote_id,
    strftime(departure, '%Y-%m-%d %H:%M:%S')
        || coalesce(strftime(return_departure, '_%Y-%m-%d %H:%M:%S'), 'no') AS round_trip_date,
    round_trip_price
FROM trips"""

ROUND_TRIPS_FLEXIBLE_RETURN = f"""{build_trips_cte("FROM newest", stays="7, 8, 9, 10")}
SELECT quote_id, destination AS airport_id, return_quote_id, stay_days, round_trip_price
FROM trips WHERE return_quote_id IS NOT NULL"""

LARGE_BATCHES = (
    "SELECT api_call_id FROM batched GROUP BY api_call_id HAVING count(*) >= 30"
)

FLIGHT_SUMMARY_BACKFILL = f"""{build_trips_cte(LARGE_BATCHES, today="date_trunc('day', last_write)")}
SELECT api_call_id, airport_id, last_write::DATE AS batch_day, n_trips,
    flight_today_minimum AS flight_minimum, flight_today_average AS flight_average
FROM fares"""

QUOTE_VALIDATION = f"""{QUOTES_CTE},
checked AS (
    SELECT quote_id, concat_ws(',',
        CASE WHEN api_call_id IS NULL THEN 'no_batch' END,
        CASE WHEN write_date IS NULL THEN 'no_write_date' END,
        CASE WHEN coalesce(origin, '') !~ '^[A-Z]{{3,4}}$' THEN 'bad_origin' END,
        CASE WHEN coalesce(destination, '') !~ '^[A-Z]{{3,4}}$' THEN 'bad_destination' END,
        CASE WHEN origin = destination THEN 'same_airport' END,
        CASE WHEN departure IS NULL THEN 'no_departure' END,
        CASE WHEN departure::DATE < write_date::DATE THEN 'departed' END,
        CASE WHEN coalesce(min_price, 0) <= 0 THEN 'bad_price' END
    ) AS faults FROM quotes
)
SELECT *, len(string_split(faults, ',')) AS n_faults FROM checked WHERE faults <> ''"""

QUOTE_BATCH_GATE = f"""{QUOTES_CTE}
SELECT api_call_id, count(*) AS n_quotes, count(*) >= 30 AS enough,
    min(write_date) AS first_write, max(write_date) AS last_write,
    count(*) FILTER (write_date > date_trunc('day', batched.last_write)) AS n_latest_day,
    api_call_id IS NOT DISTINCT FROM (FROM newest) AS is_latest
FROM batched GROUP BY api_call_id"""

QUOTE_BATCH_CHANGES = f"""{QUOTES_CTE},
pairs AS (
    SELECT api_call_id,
        lag(api_call_id) OVER (ORDER BY max(write_date), api_call_id) AS previous_call_id
    FROM usable WHERE api_call_id IS NOT NULL GROUP BY api_call_id HAVING count(*) >= 30
    QUALIFY previous_call_id IS NOT NULL
),
prices AS (
    SELECT api_call_id AS id, origin, destination, departure, min(min_price) AS price
    FROM usable GROUP BY ALL
)
SELECT api_call_id, origin, destination, previous_call_id,
    count(*) FILTER (a.price IS NULL) AS n_new,
    count(*) FILTER (b.price IS NULL) AS n_gone,
    count(*) FILTER (b.price < a.price) AS n_cheaper,
    count(*) FILTER (b.price > a.price) AS n_dearer,
    count(*) FILTER (b.price = a.price) AS n_same
FROM (FROM pairs JOIN prices ON id = previous_call_id) a
FULL JOIN (FROM pairs JOIN prices ON id = api_call_id) b
    USING (api_call_id, previous_call_id, origin, destination, departure)
GROUP BY ALL"""

CHEAPEST_TRIP_BY_STAY = f"""{QUOTES_CTE},
legs AS (SELECT *, departure::DATE AS day FROM usable WHERE api_call_id = (FROM newest))
SELECT o.destination AS airport_id, r.day - o.day AS stay_days,
    o.min_price + r.min_price AS trip_price, o.day AS departure_day,
    o.quote_id AS outbound_quote_id, r.quote_id AS return_quote_id,
    count(DISTINCT o.day) OVER (PARTITION BY airport_id, stay_days) AS n_departure_days
FROM legs o JOIN legs r ON r.origin = o.destination AND r.day - o.day BETWEEN 3 AND 14
WHERE o.origin = 'ICN' AND o.destination <> 'ICN' AND r.destination = 'ICN'
QUALIFY row_number() OVER (
    PARTITION BY airport_id, stay_days ORDER BY trip_price, o.day, o.quote_id, r.quote_id
) = 1"""

AIRPORT_NETWORKS = f"""{QUOTES_CTE},
links AS (
    SELECT origin AS a, destination AS b FROM usable UNION SELECT destination, origin FROM usable
),
reach AS (SELECT a, a AS b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS airport_id, min(b) AS network_id, count(*) AS n_airports,
    bool_or(b = 'ICN') AS reaches_home
FROM reach GROUP BY a"""

FARE_PRICE_PERIODS = f"""{QUOTES_CTE},
days AS (
    SELECT origin, destination, departure, write_day, min(min_price) AS price
    FROM usable GROUP BY ALL
),
starts AS (
    SELECT *, lag(price) OVER w AS previous_price, row_number() OVER w AS position,
        count(*) OVER (PARTITION BY origin, destination, departure) AS n
    FROM days WINDOW w AS (PARTITION BY origin, destination, departure ORDER BY write_day)
    QUALIFY previous_price IS DISTINCT FROM price
)
SELECT origin, destination, departure, write_day AS valid_from, lead(write_day) OVER w AS valid_to,
    price, previous_price, coalesce(lead(position) OVER w, n + 1) - position AS n_days
FROM starts WINDOW w AS (PARTITION BY origin, destination, departure ORDER BY write_day)"""

FARE_BOOKING_CURVE = f"""{QUOTES_CTE},
booked AS (
    SELECT *, (departure::DATE - write_day) // 7 AS lead_weeks,
        median(min_price) OVER (PARTITION BY destination) AS overall
    FROM usable WHERE origin = 'ICN' AND departure::DATE >= write_day
)
SELECT destination, lead_weeks, count(*) AS n_quotes, min(min_price) AS lowest_price,
    median(min_price) AS median_price, median(min_price) / max(overall) AS price_index
FROM booked GROUP BY ALL"""

FARE_OUTLIERS = f"""{QUOTES_CTE}
SELECT quote_id, origin, destination, min_price, median(min_price) OVER route AS route_median,
    CASE WHEN min_price > 3 * route_median THEN 'too_high'
         WHEN 3 * min_price < route_median THEN 'too_low' END AS verdict
FROM usable WINDOW route AS (PARTITION BY origin, destination)
QUALIFY count(*) OVER route >= 10 AND verdict IS NOT NULL"""

FARES_IN_LOCAL_CURRENCY = f"""{QUOTES_CTE}, {PARSED_CTE},
currencies AS (
    SELECT airport1, currency_unit FROM place_static WHERE currency_unit IS NOT NULL
    GROUP BY airport1, currency_unit
    QUALIFY row_number() OVER (PARTITION BY airport1 ORDER BY count(*) DESC, currency_unit) = 1
),
rates AS (
    SELECT left(currency_unit, 3) AS code, rate_date,
        rate / if(currency_unit LIKE '%(100)', 100, 1) AS won_per_unit
    FROM parsed WHERE rate > 0 AND rate_date IS NOT NULL
    QUALIFY raw_exchange_id = max(raw_exchange_id) OVER (PARTITION BY code, rate_date)
)
SELECT quote_id, currency_unit, rate_date, won_per_unit, min_price / won_per_unit AS local_price
FROM usable
LEFT JOIN currencies ON airport1 = destination
ASOF LEFT JOIN rates ON code = currency_unit AND write_date >= rate_date
WHERE origin = 'ICN'"""

_LATEST_FIRST_ORDER = (
    "created DESC, right(flight_price_id, 14) DESC, flight_price_id DESC"
)

FLIGHT_MONTH_AGO_COMPARISON = f"""
WITH aged AS (
    SELECT *, row_number() OVER (ORDER BY {_LATEST_FIRST_ORDER}) AS age FROM flight_price_history
)
SELECT s.flight_price_id, s.airport_id, m.flight_price_id AS month_ago_id,
    m.flight_today_minimum AS flight_month_ago_minimum,
    m.flight_today_average AS flight_month_ago_average,
    s.flight_today_minimum - m.flight_today_minimum AS minimum_change,
    s.flight_today_average - m.flight_today_average AS average_change
FROM aged s
LEFT JOIN aged m ON m.airport_id = s.airport_id AND m.created::DATE <= s.created::DATE - 30
QUALIFY row_number() OVER (PARTITION BY s.flight_price_id ORDER BY m.age) = 1"""

FARE_HISTORY_SCORE = f"""
WITH priced AS (
    SELECT airport_id, flight_today_minimum AS minimum, row_number() OVER w > 1 AS earlier,
        first(flight_today_minimum) OVER w AS current_minimum
    FROM flight_price_history WHERE airport_id IS NOT NULL AND flight_today_minimum IS NOT NULL
    WINDOW w AS (PARTITION BY airport_id ORDER BY {_LATEST_FIRST_ORDER})
)
SELECT airport_id, current_minimum, count(*) - 1 AS n_earlier,
    median(minimum::DOUBLE) FILTER (earlier) AS usual_minimum,
    CASE WHEN n_earlier = 0 THEN 100
         ELSE 100 * count(*) FILTER (earlier AND minimum >= current_minimum) // n_earlier
    END AS score
FROM priced GROUP BY airport_id, current_minimum"""

FLIGHT_HISTORY_COMPACTION = f"""
SELECT flight_price_id, airport_id, flight_today_minimum, flight_today_average, score, created
FROM flight_price_history
QUALIFY created >= '2024-01-01' OR row_number() OVER (
    PARTITION BY airport_id, date_trunc('month', created) ORDER BY {_LATEST_FIRST_ORDER}
) = 1"""
