"""DuckDB reference queries that the tests use to verify climate results at the default clock."""

from wanderscore.schemas import MEASURES

_ANY_MEASURE = f"coalesce({', '.join(MEASURES)}) IS NOT NULL"
_MEANS = ", ".join(f"avg({name}) AS {name}" for name in MEASURES)


def _above(measure: str, summer_max: int, normal_max: int) -> str:
    return f"greatest({measure} - if(summer, {summer_max}, {normal_max}), 0) AS {measure}_above"


def _below(measure: str, summer_min: int, normal_min: int) -> str:
    return f"greatest(if(summer, {summer_min}, {normal_min}) - {measure}, 0) AS {measure}_below"


OBSERVED_CTE = """
WITH observed AS (
    SELECT *, month(measure_date) AS month_of_year,
        date_trunc('month', measure_date)::DATE AS month_start
    FROM raw_climate
    WHERE measure_date > '2016-12-30' AND country IS NOT NULL AND state IS NOT NULL
)"""

SCORED_CTE = f"""{OBSERVED_CTE},
normals AS (
    SELECT *, list_avg([list_avg([average_max_temp, average_min_temp]), average_monthly_temp])
        AS place_average
    FROM (SELECT country, state, month_of_year, count(*) AS n_rows, {_MEANS}
          FROM observed GROUP BY ALL)
    WHERE {_ANY_MEASURE}
),
points AS (
    SELECT *, country IN ('ID', 'TH', 'VM', 'MY', 'LA', 'SG') OR state IN ('HI', 'GU') AS summer,
        {_above("average_max_temp", 31, 24)},
        {_above("average_monthly_temp", 28, 18)},
        {_above("days_max_temp_over32", 10, 12)},
        {_above("max_temp_month", 34, 31)},
        {_below("average_min_temp", 16, 12)},
        {_below("average_monthly_temp", 20, 12)},
        {_above("days_min_temp_under00", 1, 25)},
        {_below("min_temp_month", 13, 0)},
        {_above("days_precipitation_over25", 10, 16)},
        {_above("highest_daily_precipitation", 34, 34)},
        {_above("total_monthly_precipitation", 120, 108)},
        {_above("days_snow_depth_over25", 0, 17)},
        {_above("days_snow_fall_over25", 0, 3)},
        {_above("highest_daily_snow_depth", 0, 2)},
        {_above("highest_daily_snow_fall", 0, 14)},
        {_above("total_monthly_snowfall", 0, 21)}
    FROM normals
),
penalised AS (
    SELECT *, if(summer, 'summer', 'normal') AS profile,
        (average_max_temp_above + average_monthly_temp_above + days_max_temp_over32_above
            + max_temp_month_above) / if(summer, 1, 2) AS high_temp_penalty,
        average_min_temp_below + average_monthly_temp_below + days_min_temp_under00_above
            + min_temp_month_below AS low_temp_penalty,
        (days_precipitation_over25_above + highest_daily_precipitation_above
            + total_monthly_precipitation_above) / if(summer, 50, 100) AS rain_penalty,
        (days_snow_depth_over25_above + days_snow_fall_over25_above
            + highest_daily_snow_depth_above + highest_daily_snow_fall_above
            + total_monthly_snowfall_above) / if(summer, 50, 100) AS snow_penalty
    FROM points
),
scored AS (
    SELECT *, 100 - high_temp_penalty - low_temp_penalty - rain_penalty - snow_penalty AS score,
        CASE WHEN score >= 80 THEN 'good'
             WHEN rain_penalty >= 10 THEN 'rain'
             WHEN snow_penalty >= 10 THEN 'snow'
             WHEN high_temp_penalty >= 10 THEN 'tempHigh'
             WHEN low_temp_penalty >= 10 THEN 'tempLow'
             ELSE 'justNotGood' END AS reason_bad
    FROM penalised
)"""


def build_scores_sql(relation: str, *extra_keys: str) -> str:
    """Build a subquery for the scored normals of ``relation``, also grouped by ``extra_keys``."""
    keys = "".join(f"{name}, " for name in extra_keys)
    scored = SCORED_CTE.replace("FROM raw_climate", f"FROM {relation}")
    return f"({scored.replace('count(*) AS n_rows', f'{keys}count(*) AS n_rows')} FROM scored)"


CLIMATE_NORMALS = f"{SCORED_CTE} SELECT * FROM normals"

CLIMATE_PENALTIES = f"""{SCORED_CTE}
SELECT country, state, month_of_year, profile, high_temp_penalty, low_temp_penalty, rain_penalty,
    snow_penalty, score, reason_bad
FROM scored"""

LATEST_FIRST_ORDER = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in ("write_date", "country", "state", "measure_date", *MEASURES)
)

CLIMATE_CORRECTIONS_UPSERT = f"""
SELECT station_id, date_trunc('month', measure_date)::DATE AS month_start, country, state,
    average_monthly_temp, total_monthly_precipitation, write_date
FROM raw_climate WHERE station_id IS NOT NULL AND measure_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, month_start ORDER BY {LATEST_FIRST_ORDER}) = 1"""

CLIMATE_COVERAGE = f"""
SELECT country, year(measure_date) AS measure_year, measure_name, count(*) AS n_rows,
    count(amount) AS n_values,
    count(DISTINCT station_id) FILTER (amount IS NOT NULL) AS n_stations,
    min(amount) AS lowest, max(amount) AS highest
FROM raw_climate UNPIVOT INCLUDE NULLS (amount FOR measure_name IN ({", ".join(MEASURES)}))
WHERE country IS NOT NULL AND measure_date IS NOT NULL
GROUP BY ALL"""

CLIMATE_STATION_OUTAGES = f"""
WITH reports AS (
    SELECT DISTINCT station_id, date_trunc('month', measure_date)::DATE AS month FROM raw_climate
    WHERE station_id IS NOT NULL AND measure_date < '2024-01-01' AND {_ANY_MEASURE}
),
silent AS (
    SELECT station_id,
        unnest(generate_series(min(month), DATE '2023-12-01', INTERVAL 1 MONTH))::DATE AS month
    FROM reports GROUP BY station_id
    EXCEPT FROM reports
)
SELECT s.station_id, min(s.month) AS first_month, max(s.month) AS last_month,
    count(*) AS n_months, last_month = DATE '2023-12-01' AS ongoing
FROM silent s ASOF JOIN reports r ON r.station_id = s.station_id AND s.month > r.month
GROUP BY s.station_id, r.month"""

CLIMATE_GAP_FILL = f"""{OBSERVED_CTE},
counted AS (
    SELECT *, average_monthly_temp AS t FROM observed
    WHERE station_id IS NOT NULL AND average_monthly_temp IS NOT NULL
),
calendar AS (
    SELECT country, state, station_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM counted GROUP BY country, state, station_id
)
SELECT country, state, station_id, month_start, coalesce(own, station, region) AS temperature,
    CASE WHEN own IS NOT NULL THEN 'observed' WHEN station IS NOT NULL THEN 'station'
         WHEN region IS NOT NULL THEN 'region' ELSE 'none' END AS basis
FROM (SELECT *, month(month_start) AS month_of_year FROM calendar)
NATURAL LEFT JOIN (
    SELECT country, state, station_id, month_start, avg(t) AS own FROM counted GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT country, state, station_id, month_of_year, avg(t) AS station FROM counted GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT country, state, month_of_year, avg(t) AS region FROM counted GROUP BY ALL)"""

CLIMATE_ANOMALIES = f"""{OBSERVED_CTE},
compared AS (
    SELECT *, avg(average_monthly_temp) OVER w AS normal_temp,
        avg(total_monthly_precipitation) OVER w AS normal_precipitation
    FROM observed WINDOW w AS (PARTITION BY country, state, month_of_year)
)
SELECT country, state, month_start, count(*) AS n_rows, avg(average_monthly_temp) AS mean_temp,
    avg(total_monthly_precipitation) AS mean_precipitation,
    if(abs(mean_temp - max(normal_temp)) < 1e-9, 0, mean_temp - max(normal_temp)) AS temp_anomaly,
    mean_precipitation / nullif(max(normal_precipitation), 0) AS precipitation_ratio
FROM compared GROUP BY country, state, month_start"""

CLIMATE_FAHRENHEIT_SUSPECTS = """
WITH readings AS (
    SELECT station_id, country, state, measure_date,
        unnest(['average_monthly_temp', 'average_max_temp', 'average_min_temp']) AS measure,
        unnest([average_monthly_temp, average_max_temp, average_min_temp]) AS stored_temp,
        unnest([NULL, average_monthly_temp, coalesce(average_monthly_temp, average_max_temp)])
            AS preferred_temp
    FROM raw_climate
    WHERE country IS NOT NULL AND state IS NOT NULL AND measure_date IS NOT NULL
)
SELECT * EXCLUDE (preferred_temp), (stored_temp - 32) / 1.8 AS as_celsius,
    median(stored_temp) OVER (PARTITION BY country, state, month(measure_date), measure)
        AS usual_temp
FROM readings
QUALIFY preferred_temp IS NULL
    AND abs(stored_temp - usual_temp) > greatest(15, 2 * abs(as_celsius - usual_temp))"""

CLIMATE_WARMING_TREND = """
WITH centred AS (
    SELECT country, state, year(measure_date) AS year,
        year(measure_date) - avg(year(measure_date)) OVER w AS x,
        average_monthly_temp - avg(average_monthly_temp) OVER w AS y
    FROM raw_climate
    WHERE country IS NOT NULL AND state IS NOT NULL AND measure_date IS NOT NULL
        AND average_monthly_temp IS NOT NULL
    WINDOW w AS (PARTITION BY country, state, month(measure_date))
),
fitted AS (
    SELECT country, state, count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year,
        10 * sum(x * y) / nullif(sum(x * x), 0) AS slope
    FROM centred GROUP BY ALL
)
SELECT * EXCLUDE (slope), if(abs(slope) < 1e-9, 0, slope) AS degrees_per_decade FROM fitted"""
