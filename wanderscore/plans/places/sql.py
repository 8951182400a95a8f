"""DuckDB reference queries that tests use to verify place results at the default clock."""

from wanderscore.plans.climate.sql import SCORED_CTE


def build_scored_places_sql(
    exchange: str = "exchange_history",
    flight: str = "flight_price_history",
    weather: str = "weather_history",
    places: str = "place_static",
) -> str:
    """Build the ``log``, ``newest`` and ``scored`` CTEs from the three history tables."""
    return f"""
WITH log AS (
    SELECT * FROM (
        SELECT 'exchange' AS source, left(currency_unit, 3) AS code, '' AS state,
            exchange_id AS snapshot_id, score, created FROM {exchange}
        UNION ALL SELECT 'flight', airport_id, '', flight_price_id, score, created FROM {flight}
        UNION ALL SELECT 'weather', country, state, weather_id, score, created FROM {weather}
            WHERE target_month = 2
    ) WHERE code IS NOT NULL AND state IS NOT NULL
),
newest AS (
    FROM log QUALIFY row_number() OVER (
        PARTITION BY source, code, state
        ORDER BY created DESC, right(snapshot_id, 14) DESC, snapshot_id DESC
    ) = 1
),
parts AS (
    SELECT p.*,
        e.snapshot_id AS exchange_snapshot, e.score AS exchange_found,
        w.snapshot_id AS weather_snapshot, w.score AS weather_found,
        f.snapshot_id AS flight_snapshot, f.score AS flight_found,
        coalesce(e.score, 100) AS exchange_score,
        coalesce(w.score, avg(w.score) OVER ()) AS weather_score,
        coalesce(f.score, 100) AS flight_score
    FROM {places} p
    LEFT JOIN newest e ON e.source = 'exchange' AND e.code = p.currency_unit
    LEFT JOIN newest f ON f.source = 'flight' AND f.code = p.airport1
    LEFT JOIN newest w ON w.source = 'weather' AND w.code = p.country_code
        AND w.state = coalesce(p.state_code, 'no_state')
),
scored AS (
    SELECT *,
        trunc(exchange_score * 2e-1 + weather_score * 6e-1 + flight_score * 2e-1)::BIGINT AS score
    FROM parts
)"""


PLACES = build_scored_places_sql()

SNAPSHOT_SELECT = """
SELECT
    printf('placeMainDesc_%04d_20240131093000', row_number() OVER (ORDER BY place_id))
        AS place_main_desc_id,
    place_id, score,
    TIMESTAMP '2024-01-31 09:30:00' AS created, TIMESTAMP '2024-01-31' AS date_to_show
FROM scored"""

PLACE_SCORES = PLACES + SNAPSHOT_SELECT

_SELECT_BY_PLACE = f"{PLACES} SELECT place_id"
PROJECT_COLUMNS = f"{PLACES} SELECT * FROM log"
LATEST_PER_KEY = f"{PLACES} SELECT * FROM newest"
CURRENT_SCORES_UPSERT = LATEST_PER_KEY
JOIN_EXCHANGE_SCORE = (
    f"{_SELECT_BY_PLACE}, currency_unit, exchange_snapshot, exchange_found FROM scored"
)
JOIN_FLIGHT_SCORE = (
    f"{_SELECT_BY_PLACE}, airport1, flight_snapshot, flight_found FROM scored"
)
JOIN_WEATHER_SCORE = f"""{_SELECT_BY_PLACE},
country_code, state_code, weather_snapshot, weather_found FROM scored"""
FILL_DEFAULTS = f"{_SELECT_BY_PLACE}, exchange_score, flight_score FROM scored"
IMPUTE_MEAN = f"{_SELECT_BY_PLACE}, weather_found, weather_score FROM scored"
WEIGHTED_SCORE = f"{_SELECT_BY_PLACE}, exchange_score, weather_score, flight_score, score FROM scored"
SEQUENCE_IDS = f"SELECT place_id, place_main_desc_id FROM ({PLACE_SCORES})"
AUDIT_COLUMNS = f"SELECT place_id, created, date_to_show FROM ({PLACE_SCORES})"

PLACE_SCORE_BREAKDOWN = f"""{_SELECT_BY_PLACE},
    exchange_snapshot AS exchange_id, weather_snapshot AS weather_id,
    flight_snapshot AS flight_price_id, exchange_score, weather_score, flight_score,
    3 - list_count([exchange_found, weather_found, flight_found]) AS n_filled
FROM scored"""

PLACE_RANKING = f"""{_SELECT_BY_PLACE}, country_code, score,
    rank() OVER (ORDER BY score DESC) AS overall_rank,
    row_number() OVER (ORDER BY score DESC, place_id) AS overall_position,
    CASE WHEN country_code IS NOT NULL
        THEN row_number() OVER (PARTITION BY country_code ORDER BY score DESC, place_id)
    END AS country_position
FROM scored WHERE score IS NOT NULL"""

PLACE_WEIGHT_SCENARIOS = f"""{PLACES},
tried AS (
    SELECT *, 10 - exchange_tenths - weather_tenths AS flight_tenths,
        trunc(exchange_score * (exchange_tenths / 10) + weather_score * (weather_tenths / 10)
            + flight_score * (flight_tenths / 10))::BIGINT AS trial
    FROM (
        SELECT *, unnest(range(1, 10 - exchange_tenths)) AS weather_tenths
        FROM (SELECT *, unnest(range(1, 9)) AS exchange_tenths FROM scored)
    )
    WHERE country_code IS NOT NULL AND weather_score IS NOT NULL
)
SELECT exchange_tenths, weather_tenths, flight_tenths, country_code, count(*) AS n_places,
    avg(trial) AS mean_score, max(trial) AS best_score,
    count(*) FILTER (trial > score) AS n_higher, count(*) FILTER (trial < score) AS n_lower
FROM tried GROUP BY ALL"""

_DOMINANCE_CONDITION = """b.fare <= a.fare AND b.weather_score >= a.weather_score
    AND (b.fare < a.fare OR b.weather_score > a.weather_score)"""

DESTINATION_FRONTIER = f"""{PLACES},
deals AS (
    SELECT place_id, country_code, flight_today_minimum AS fare,
        weather_found::BIGINT AS weather_score
    FROM scored JOIN flight_price_history ON flight_price_id = flight_snapshot
    WHERE flight_today_minimum IS NOT NULL AND weather_found IS NOT NULL
)
SELECT *, NOT EXISTS (FROM deals b WHERE {_DOMINANCE_CONDITION}) AS unbeaten_worldwide
FROM deals a WHERE NOT EXISTS (FROM deals b WHERE b.country_code = a.country_code AND {_DOMINANCE_CONDITION})"""

PLACE_CARDS_EXPORT = f"""{_SELECT_BY_PLACE}, title_kor, subtitle,
    (SELECT struct_pack(weather_id, score := w.score, rain_days, description)
     FROM weather_history w WHERE weather_id = weather_snapshot) AS weather_card,
    (SELECT struct_pack(exchange_id, today_rate, rate_description)
     FROM exchange_history WHERE exchange_id = exchange_snapshot) AS exchange_card,
    (SELECT struct_pack(flight_price_id, flight_today_minimum, flight_price_description)
     FROM flight_price_history WHERE flight_price_id = flight_snapshot) AS flight_card
FROM scored"""

PLACE_BEST_MONTHS = f"""{SCORED_CTE},
calendar AS (
    SELECT place_id, p.month, trunc(score)::BIGINT AS score
    FROM (SELECT *, unnest(range(1, 13)) AS month FROM place_static) p
    LEFT JOIN scored ON country = country_code AND state = coalesce(state_code, 'no_state')
        AND month_of_year = p.month
)
SELECT place_id, list(score ORDER BY month) AS month_scores,
    first(month ORDER BY score DESC, month) FILTER (score IS NOT NULL) AS best_month,
    max(score) AS best_score, count(*) FILTER (score >= 80) AS n_good_months
FROM calendar GROUP BY place_id"""


def _normalize_code_sql(code: str) -> str:
    letters = "abcdefghijklmnopqrstuvwxyz"
    return f"translate(trim({code}, ' '), '{letters}', '{letters.upper()}')"


PLACE_SOURCE_GAPS = f"""
WITH known AS (
    SELECT 'flight' AS source, query_destination_place AS code, '' AS state FROM raw_flight_quotes
    UNION SELECT 'exchange', left(currency_unit, 3), '' FROM raw_exchange
    UNION SELECT 'weather', country, state FROM raw_climate
),
wanted AS (
    SELECT place_id, 'flight' AS source, airport1 AS code, '' AS state FROM place_static
    UNION ALL SELECT place_id, 'exchange', currency_unit, '' FROM place_static
    UNION ALL
    SELECT place_id, 'weather', country_code, coalesce(state_code, 'no_state') FROM place_static
)
SELECT place_id, source,
    CASE WHEN code IS NULL THEN 'no_code'
         WHEN EXISTS (
            FROM known k WHERE k.source = w.source AND {_normalize_code_sql("k.code")} = {_normalize_code_sql("w.code")}
                AND {_normalize_code_sql("k.state")} = {_normalize_code_sql("w.state")}
         ) THEN 'spelling'
         ELSE 'unknown' END AS gap
FROM wanted w ANTI JOIN known USING (source, code, state)"""

DUPLICATE_PLACES = f"""
SELECT place_id, first(place_id) OVER (same ORDER BY created, place_id) AS original_id,
    count(*) OVER same AS n_entries
FROM place_static WHERE coalesce(title_kor, title_eng) IS NOT NULL
WINDOW same AS (
    PARTITION BY country_code, state_code,
        {_normalize_code_sql("nfc_normalize(title_kor)")}, {_normalize_code_sql("nfc_normalize(title_eng)")}
)
QUALIFY place_id <> original_id"""

PLACE_CATALOG_CLEANING = f"""
WITH entries AS (
    SELECT place_id, created, nullif({_normalize_code_sql("p.country_code")}, '') AS country_code,
        nullif(nullif({_normalize_code_sql("p.state_code")}, ''), 'NO_STATE') AS state_code,
        nullif({_normalize_code_sql("p.airport1")}, '') AS airport1,
        nullif({_normalize_code_sql("p.currency_unit")}, '') AS currency_unit,
        nullif({_normalize_code_sql("nfc_normalize(title_kor)")}, '') AS korean,
        nullif({_normalize_code_sql("nfc_normalize(title_eng)")}, '') AS english
    FROM place_static p
),
merged AS (
    SELECT place_id, first(place_id) OVER (
        PARTITION BY country_code, state_code, korean, english ORDER BY created, place_id
    ) AS original_id
    FROM entries WHERE country_code IS NOT NULL AND coalesce(korean, english) IS NOT NULL
    QUALIFY place_id <> original_id
),
respelled AS (FROM entries ANTI JOIN merged USING (place_id)),
cleaned AS (
    SELECT place_id, country_code, state_code,
        coalesce(p.airport1, (
            SELECT v.airport1 FROM respelled v
            WHERE v.country_code = p.country_code AND v.state_code IS NOT DISTINCT FROM p.state_code
            GROUP BY v.airport1 ORDER BY count(v.airport1) DESC, v.airport1 LIMIT 1
        )) AS airport1,
        coalesce(p.currency_unit, (
            SELECT v.currency_unit FROM respelled v WHERE v.country_code = p.country_code
            GROUP BY v.currency_unit ORDER BY count(v.currency_unit) DESC, v.currency_unit LIMIT 1
        )) AS currency_unit
    FROM respelled p
)
SELECT c.*, (SELECT count(*) FROM merged WHERE original_id = c.place_id) AS n_merged,
    old.score AS score_before, new.score AS score_after
FROM cleaned c
JOIN ({PLACES} FROM scored) old USING (place_id)
JOIN ({build_scored_places_sql(places="cleaned")} FROM scored) new USING (place_id)"""

STALE_PLACE_SCORES = f"""{PLACES}
SELECT *,
    DATE '2024-01-31' - try_strptime(right(snapshot_id, 14), '%Y%m%d%H%M%S')::DATE AS age_days
FROM (
    SELECT place_id, unnest(['exchange', 'flight', 'weather']) AS source,
        unnest([exchange_snapshot, flight_snapshot, weather_snapshot]) AS snapshot_id
    FROM scored
)
WHERE age_days > 7"""


def _score_as_of_sql(history_table: str, id_column: str, join_condition: str) -> str:
    return f"""(
        SELECT h.score::DOUBLE FROM {history_table} h
        WHERE {join_condition} AND right({id_column}, 14) <= strftime(clock, '%Y%m%d%H%M%S')
        ORDER BY right({id_column}, 14) DESC, {id_column} DESC LIMIT 1
    )"""


_EXCHANGE_SCORE_AS_OF = _score_as_of_sql(
    "exchange_history", "exchange_id", "left(h.currency_unit, 3) = p.currency_unit"
)
_FLIGHT_SCORE_AS_OF = _score_as_of_sql(
    "flight_price_history", "flight_price_id", "airport_id = airport1"
)
_WEATHER_SCORE_AS_OF = _score_as_of_sql(
    "weather_history",
    "weather_id",
    "country = country_code AND state = coalesce(state_code, 'no_state')"
    " AND target_month = month(clock) % 12 + 1",
)

PLACE_SCORE_BACKFILL = f"""
WITH dated AS (
    SELECT *, unnest(generate_series(DATE '2023-02-01', DATE '2024-01-01', INTERVAL 1 MONTH))
        - INTERVAL 1 SECOND AS clock
    FROM place_static
),
found AS (
    SELECT clock, place_id, {_EXCHANGE_SCORE_AS_OF} AS e, {_WEATHER_SCORE_AS_OF} AS w, {_FLIGHT_SCORE_AS_OF} AS f
    FROM dated p WHERE created <= clock
)
SELECT clock::DATE AS score_day, place_id,
    trunc(coalesce(e, 100) * 2e-1 + coalesce(w, avg(w) OVER (PARTITION BY clock)) * 6e-1
        + coalesce(f, 100) * 2e-1)::BIGINT AS score
FROM found"""

SNAPSHOT_RUN_LOG = """
WITH log AS (
    SELECT 'exchange' AS source, right(exchange_id, 14) AS run_stamp, currency_unit AS key, score
    FROM exchange_history
    UNION ALL SELECT 'flight', right(flight_price_id, 14), airport_id, score
    FROM flight_price_history
    UNION ALL SELECT 'weather', right(weather_id, 14), hex(country) || '/' || state, score
    FROM weather_history
),
aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY source ORDER BY run_stamp) AS run,
        min(run_stamp) OVER (PARTITION BY source, key) AS first_stamp
    FROM log
),
lost AS (
    SELECT source, run, count(key) AS n_lost
    FROM (SELECT source, run + 1 AS run, key FROM aged EXCEPT SELECT source, run, key FROM aged)
    GROUP BY ALL
)
SELECT source, run_stamp, count(*) AS n_rows, count(*) - count(key) AS n_keyless,
    count(*) - count(score) AS n_null_scores, count(DISTINCT key) AS n_keys,
    count(DISTINCT key) FILTER (run_stamp = first_stamp) AS n_new,
    coalesce(max(n_lost), 0) AS n_lost
FROM aged LEFT JOIN lost USING (source, run) GROUP BY source, run_stamp"""
