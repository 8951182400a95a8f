"""DuckDB reference queries used by the tests to verify weather results at the default clock."""

from wanderscore.plans.climate.sql import SCORED_CTE, build_scores_sql

SCAN_SINCE = "SELECT * FROM raw_climate WHERE measure_date > '2016-12-30'"
DATE_PARTS = """
SELECT station_id, measure_date, year(measure_date) AS measure_year,
    month(measure_date) AS month_of_year
FROM raw_climate"""
TARGET_MONTH_ROWS = f"""{SCAN_SINCE}
AND month(measure_date) = 2 AND country IS NOT NULL AND state IS NOT NULL"""
CLIMATE_PROFILE = """
SELECT DISTINCT country, state,
    if(country IN ('ID', 'TH', 'VM', 'MY', 'LA', 'SG') OR state IN ('HI', 'GU'), 'summer', 'normal')
        AS profile
FROM raw_climate"""

_SELECT_BY_MONTH = f"{SCORED_CTE} SELECT country, state, month_of_year"
HINGE = f"{_SELECT_BY_MONTH}, COLUMNS('_(above|below)$') FROM scored"
UNION_ALL = f"""{_SELECT_BY_MONTH},
high_temp_penalty, low_temp_penalty, rain_penalty, snow_penalty FROM scored"""
SUMMER_PENALTIES = f"{UNION_ALL} WHERE summer"
NORMAL_PENALTIES = f"{UNION_ALL} WHERE NOT summer"
WEATHER_SCORE = f"{_SELECT_BY_MONTH}, score FROM scored"
WEATHER_REASON = f"{_SELECT_BY_MONTH}, reason_bad FROM scored"
ROW_MEAN = f"{_SELECT_BY_MONTH}, list_avg([average_max_temp, average_min_temp]) AS midrange FROM scored"
PLACE_TEMPERATURE = f"{_SELECT_BY_MONTH}, place_average FROM scored"

DROP_SENTINEL = (
    "SELECT * FROM raw_seoul_weather WHERE temperature_max IS DISTINCT FROM -999"
)
LATEST_VALUE = f"""
SELECT write_date, raw_weather_seoul_id, temperature FROM ({DROP_SENTINEL})
ORDER BY write_date DESC NULLS LAST, raw_weather_seoul_id DESC LIMIT 1"""
_SEOUL_NOW = f"(SELECT temperature FROM ({LATEST_VALUE}))"
ATTACH_SCALAR = (
    f"SELECT weather_id, seoul_today, {_SEOUL_NOW} AS seoul_now FROM weather_history"
)


def build_refresh_sql(snapshots_sql: str) -> str:
    """Build a query that recomputes each weather snapshot's Seoul comparison and description."""
    return f"""
SELECT weather_id, country, state, target_month, score, reason_bad,
    comparison AS compare_temp_seoul, coalesce(rain_days, 0) AS rain_days, place_average,
    seoul_now AS seoul_today, low_temp_penalty, high_temp_penalty, snow_penalty, rain_penalty,
    '날씨' AS title,
    '한 달 뒤는 ' || CASE
        WHEN score < 80 AND reason_bad = 'rain' THEN '비가 많이 와 조금 불편한 시기에요.'
        WHEN score < 80 AND reason_bad = 'snow' THEN '눈이 많이 와 조금 불편한 시기에요.'
        WHEN score < 80 AND reason_bad = 'tempHigh' THEN '많이 더워 여행하기 불편한 시기에요.'
        WHEN score < 80 AND reason_bad = 'tempLow' THEN '많이 추워 여행하기 불편한 시기에요.'
        WHEN score < 80 AND reason_bad = 'justNotGood' THEN '여행하기 조금 불편한 날씨에요.'
        WHEN score >= 80 AND score < 90 THEN '여행하기 적당한 시기에요.'
        ELSE '가장 즐기기 좋은 시기에요.' END
    || ' ' || CASE comparison
        WHEN 'lowerHere' THEN '지금의 한국 기온보다는 낮아요.'
        WHEN 'higherHere' THEN '지금의 한국 기온보다는 높아요.'
        ELSE '지금의 한국 기온과 비슷해요' END AS description,
    TIMESTAMP '2024-01-31 09:30:00' AS created, TIMESTAMP '2024-01-31' AS date_to_show
FROM (
    SELECT *, CASE WHEN seoul_now - place_average > 3 THEN 'lowerHere'
        WHEN seoul_now - place_average < -3 THEN 'higherHere' ELSE 'similar' END AS comparison
    FROM (SELECT *, {_SEOUL_NOW} AS seoul_now FROM ({snapshots_sql}))
)"""


WEATHER_REFRESH = build_refresh_sql("FROM weather_history")

_UNROUNDED = build_refresh_sql(f"""{SCORED_CTE}
SELECT *, month_of_year AS target_month, days_precipitation_over00 AS rain_days,
    printf('weather_%04d_20240131093000', row_number() OVER (ORDER BY summer, country, state))
        AS weather_id
FROM scored WHERE month_of_year = 2""")

WEATHER_SUMMARY = f"""
SELECT * REPLACE (
    trunc(score)::BIGINT AS score, trunc(rain_days)::BIGINT AS rain_days,
    trunc(place_average)::BIGINT AS place_average
) FROM ({_UNROUNDED})"""
COMPARE_TO_HOME = f"""
SELECT country, state, place_average, seoul_today, compare_temp_seoul FROM ({_UNROUNDED})"""
WEATHER_DESCRIPTION = f"""
SELECT country, state, score, reason_bad, compare_temp_seoul, description FROM ({_UNROUNDED})"""
TRUNCATE_INT = (
    f"SELECT country, state, score, rain_days, place_average FROM ({WEATHER_SUMMARY})"
)

REPLACE_TABLE = (
    "SELECT * REPLACE (coalesce(rain_days, 0) AS rain_days) FROM weather_history"
)

DATABASE_APPEND_AND_REPLACE = f"""
SELECT weather_id, country, state, score, rain_days, rain_penalty, description, created
FROM ({REPLACE_TABLE}) WHERE target_month = 2"""

SEOUL_DAILY_TEMPERATURE = """
WITH aged AS (
    SELECT *, temperature_max IS DISTINCT FROM -999 AS kept,
        row_number() OVER (ORDER BY write_date DESC, raw_weather_seoul_id DESC) AS age
    FROM raw_seoul_weather WHERE write_date IS NOT NULL
)
SELECT write_date::DATE AS write_day, count(*) AS n_readings,
    count(*) FILTER (NOT kept) AS n_dropped,
    first(raw_weather_seoul_id ORDER BY age) FILTER (kept) AS reading_id,
    first(temperature ORDER BY age) FILTER (kept) AS seoul_today,
    first(temperature ORDER BY age) FILTER (kept AND temperature <> -999) AS clean_temperature
FROM aged GROUP BY ALL"""

SEOUL_FORECAST_DRIFT = """
WITH drifts AS (
    SELECT (epoch_us(forcast_date) - epoch_us(write_date)) // 3600000000 AS lead_hours,
        temperature - first(temperature) OVER w AS drift
    FROM raw_seoul_weather WHERE write_date <= forcast_date AND temperature <> -999
    WINDOW w AS (PARTITION BY forcast_date ORDER BY write_date DESC, raw_weather_seoul_id DESC)
    QUALIFY write_date < first(write_date) OVER w
)
SELECT lead_hours, count(*) AS n_readings, avg(abs(drift)) AS mean_abs_drift,
    sqrt(avg(drift * drift)) AS root_mean_square_drift,
    if(abs(avg(drift)) < 1e-9, 0, avg(drift)) AS mean_drift
FROM drifts GROUP BY ALL"""

WEATHER_SUMMARY_BACKFILL = f"""
WITH days AS (
    SELECT (unnest(generate_series(DATE '2016-01-01', DATE '2024-01-01', INTERVAL 1 MONTH))
        - INTERVAL 1 DAY)::DATE AS score_day
),
known AS (
    FROM days JOIN raw_climate ON month(measure_date) = month(score_day + 1)
    WHERE measure_date::DATE <= score_day AND coalesce(write_date::DATE <= score_day, true)
),
next_month AS (FROM days JOIN raw_climate ON date_trunc('month', measure_date) = score_day + 1)
SELECT score_day, country, state, k.month_of_year AS target_month, k.n_rows, k.score, k.reason_bad,
    n.score AS observed_score
FROM {build_scores_sql("known", "score_day")} k
LEFT JOIN {build_scores_sql("next_month", "score_day")} n USING (score_day, country, state)"""

WEATHER_HISTORY_REPAIR = """
WITH stamped AS (
    SELECT *, try_strptime(right(weather_id, 14), '%Y%m%d%H%M%S') AS built FROM weather_history
),
repaired AS (
    SELECT weather_id, country, state,
        if(target_month BETWEEN 1 AND 12, target_month, month(built) % 12 + 1)::INT AS target_month,
        score,
        CASE WHEN reason_bad IN ('good', 'rain', 'snow', 'tempHigh', 'tempLow', 'justNotGood')
                THEN reason_bad
             WHEN score >= 80 THEN 'good'
             WHEN rain_penalty >= 10 THEN 'rain'
             WHEN snow_penalty >= 10 THEN 'snow'
             WHEN high_temp_penalty >= 10 THEN 'tempHigh'
             WHEN low_temp_penalty >= 10 THEN 'tempLow'
             ELSE 'justNotGood' END AS reason_bad,
        built AS created, built::DATE::TIMESTAMP AS date_to_show
    FROM stamped
    WHERE strftime(built, '%Y%m%d%H%M%S') = right(weather_id, 14) AND year(built) > 0
        AND country IS NOT NULL AND state IS NOT NULL
    QUALIFY weather_id = max(weather_id) OVER (PARTITION BY country, state, built)
)
SELECT *, created = max(created) OVER (PARTITION BY country, state, target_month) AS is_current
FROM repaired"""
