"""DuckDB reference queries used by the tests to verify exchange results at the default run time."""


def number(column: str) -> str:
    """Return SQL that parses a string column as a finite double, or NULL if it is invalid."""
    cleaned_sql = f"trim(replace({column}, ',', ''), ' ')"
    return (
        rf"CASE WHEN regexp_full_match({cleaned_sql}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
        f" AND isfinite(TRY_CAST({cleaned_sql} AS DOUBLE)) THEN TRY_CAST({cleaned_sql} AS DOUBLE) END"
    )


def _mean_diff_sql(short_mean: str, long_mean: str) -> str:
    return f"(CASE WHEN abs({short_mean} - {long_mean}) < 1e-9 THEN 0 ELSE {short_mean} - {long_mean} END)"


PARSED_CTE = f"parsed AS (SELECT *, {number('basic_rate')} AS rate FROM raw_exchange)"

_SIGNAL_COLUMNS = f"""
    CASE WHEN mv5 IS NOT NULL THEN 100 - greatest({_mean_diff_sql("mv5", "mv500")}, 0) / 2 END AS score,
    CASE sign({_mean_diff_sql("today_rate", "mv500")})
        WHEN -1 THEN 'low' WHEN 1 THEN 'high' ELSE 'fair' END AS rate_level,
    CASE WHEN {_mean_diff_sql("mv5", "mv10")} > 0 AND {_mean_diff_sql("mv10", "mv60")} > 0 THEN 'keeps_rising'
         WHEN {_mean_diff_sql("mv5", "mv10")} > 0 THEN 'rose'
         WHEN {_mean_diff_sql("mv5", "mv10")} < 0 AND {_mean_diff_sql("mv10", "mv60")} < 0 THEN 'keeps_falling'
         WHEN {_mean_diff_sql("mv5", "mv10")} < 0 THEN 'fell'
         ELSE 'steady' END AS trend"""

CURRENT_CTE = f"""
WITH {PARSED_CTE},
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY currency_unit) AS n,
        row_number() OVER (
            PARTITION BY currency_unit ORDER BY rate_date DESC NULLS LAST, raw_exchange_id DESC
        ) AS rank
    FROM parsed WHERE currency_unit IS NOT NULL
),
figures AS (
    SELECT currency_unit, count(*) AS n_rows,
        max(currency_name) FILTER (rank = 1) AS currency_name,
        max(rate) FILTER (rank = 1) AS today_rate,
        max(rate) FILTER (rank = least(5, n)) AS week_ago_rate,
        max(rate) FILTER (rank = least(20, n)) AS month_ago_rate,
        avg(rate) FILTER (rank <= 5) AS mv5,
        avg(rate) FILTER (rank <= 10) AS mv10,
        avg(rate) FILTER (rank <= 20) AS mv20,
        avg(rate) FILTER (rank <= 60) AS mv60,
        avg(rate) FILTER (rank <= 500) AS mv500
    FROM ranked GROUP BY currency_unit
),
verdicts AS (
    SELECT *, {_SIGNAL_COLUMNS},
        CASE rate_level
            WHEN 'low' THEN '환율이 낮은 편이에요.'
            WHEN 'high' THEN '환율이 높은 편이에요.'
            ELSE '환율이 적절해요.' END AS level_text,
        CASE trend
            WHEN 'keeps_rising' THEN '환율이 계속 오르고 있어요.'
            WHEN 'rose' THEN '환율이 최근 올랐어요.'
            WHEN 'keeps_falling' THEN '환율이 계속 내리고 있어요.'
            WHEN 'fell' THEN '환율이 최근 내렸어요.'
            ELSE '환율이 큰 변화가 없어요.' END AS trend_text,
        level_text || ' ' || trend_text AS rate_description
    FROM figures
)"""

SCAN_TABLE = "SELECT * FROM raw_exchange"
PARSE_NUMBER = f"WITH {PARSED_CTE} SELECT raw_exchange_id, basic_rate, rate FROM parsed"
CURRENCY_CODE = """
SELECT raw_exchange_id, currency_unit, left(currency_unit, 3) AS currency_code FROM raw_exchange"""
TOP_N_PER_KEY = f"""{CURRENT_CTE}
SELECT currency_unit, rank, raw_exchange_id, rate_date, rate FROM ranked WHERE rank <= 500"""
TRAILING_MEANS = (
    f"{CURRENT_CTE} SELECT currency_unit, mv5, mv10, mv20, mv60, mv500 FROM figures"
)
NTH_LATEST = f"""{CURRENT_CTE}
SELECT currency_unit, today_rate, week_ago_rate, month_ago_rate FROM figures"""
LOOKUP_NAME = f"{CURRENT_CTE} SELECT currency_unit, currency_name FROM figures"
RATE_SCORE = f"{CURRENT_CTE} SELECT currency_unit, mv5, mv500, score FROM verdicts"
RATE_LEVEL = f"""{CURRENT_CTE}
SELECT currency_unit, today_rate, mv500, rate_level, level_text FROM verdicts"""
RATE_TREND = f"{CURRENT_CTE} SELECT currency_unit, mv5, mv10, mv60, trend, trend_text FROM verdicts"
JOIN_SENTENCES = f"""{CURRENT_CTE}
SELECT currency_unit, level_text, trend_text, rate_description FROM verdicts"""

EXCHANGE_SUMMARY = f"""{CURRENT_CTE}
SELECT
    printf('exchange_%04d_20240131093000', row_number() OVER (ORDER BY currency_unit))
        AS exchange_id,
    currency_unit, currency_name, score, today_rate, week_ago_rate, month_ago_rate,
    NULL::VARCHAR AS rate_title, rate_description,
    TIMESTAMP '2024-01-31 09:30:00' AS created, TIMESTAMP '2024-01-31' AS date_to_show
FROM verdicts"""

APPEND_TABLE = f"SELECT * FROM exchange_history UNION ALL ({EXCHANGE_SUMMARY})"

RATE_MOMENTUM = f"""{CURRENT_CTE}
SELECT currency_unit, n_rows, mv5, mv10, mv20, mv60, mv500,
    {_mean_diff_sql("mv5", "mv10")} AS recent_num,
    {_mean_diff_sql("mv10", "mv20")} AS month_num,
    {_mean_diff_sql("mv20", "mv60")} AS quarter_num
FROM figures"""

RECENT_RATE_LIST = f"""{CURRENT_CTE}
SELECT currency_unit, list(rate ORDER BY rank DESC) AS rate_list, count(*) AS n_entries,
    min(rate_date) AS first_date, max(rate_date) AS last_date
FROM ranked WHERE rank <= 20 GROUP BY currency_unit"""

EXCHANGE_SUMMARY_BACKFILL = f"""
WITH {PARSED_CTE},
means AS (
    SELECT currency_unit, rate_date, rate AS today_rate,
        avg(rate) OVER (w ROWS 4 PRECEDING) AS mv5,
        avg(rate) OVER (w ROWS 9 PRECEDING) AS mv10,
        avg(rate) OVER (w ROWS 59 PRECEDING) AS mv60,
        avg(rate) OVER (w ROWS 499 PRECEDING) AS mv500
    FROM parsed WHERE currency_unit IS NOT NULL AND rate_date IS NOT NULL
    WINDOW w AS (PARTITION BY currency_unit ORDER BY rate_date, raw_exchange_id)
    QUALIFY lead(rate_date) OVER w IS DISTINCT FROM rate_date
)
SELECT *, {_SIGNAL_COLUMNS} FROM means"""

RATE_TREND_SPELLS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY currency_unit ORDER BY rate_date)
        - row_number() OVER (PARTITION BY currency_unit, trend ORDER BY rate_date) AS spell
    FROM ({EXCHANGE_SUMMARY_BACKFILL})
)
SELECT currency_unit, min(rate_date) AS start_date, max(rate_date) AS end_date, trend,
    count(*) AS n_dates
FROM numbered GROUP BY currency_unit, trend, spell"""

DAILY_CTE = f"""
WITH {PARSED_CTE},
daily AS (
    SELECT *, rate_date::DATE AS rate_day FROM parsed
    WHERE rate > 0 AND currency_unit IS NOT NULL AND rate_date IS NOT NULL
    QUALIFY raw_exchange_id = max(raw_exchange_id) OVER (PARTITION BY currency_unit, rate_day)
)"""

RATE_SIGNAL_BACKTEST = f"""{DAILY_CTE},
judged AS (
    SELECT *, lead(rate, 20) OVER w AS outcome, avg(rate) OVER (w ROWS 499 PRECEDING) AS mean
    FROM daily WINDOW w AS (PARTITION BY currency_unit ORDER BY rate_day)
)
SELECT currency_unit,
    CASE sign({_mean_diff_sql("rate", "mean")})
        WHEN -1 THEN 'low' WHEN 1 THEN 'high' ELSE 'fair' END AS rate_level,
    count(*) AS n_days,
    count(*) FILTER (outcome > rate) AS n_rose,
    count(*) FILTER (outcome < rate) AS n_fell,
    avg(outcome / rate) AS mean_ratio
FROM judged WHERE outcome IS NOT NULL GROUP BY ALL"""

RATE_CALENDAR_FILL = f"""{DAILY_CTE},
calendar AS (
    SELECT currency_unit,
        unnest(generate_series(min(rate_day), DATE '2024-01-31', INTERVAL 1 DAY))::DATE
            AS calendar_day
    FROM daily GROUP BY currency_unit
),
filled AS (
    SELECT c.*, d.rate, c.calendar_day - d.rate_day AS age_days
    FROM calendar c
    ASOF JOIN daily d ON c.currency_unit = d.currency_unit AND c.calendar_day >= d.rate_day
)
SELECT f.*, w.rate AS week_ago_rate, m.rate AS month_ago_rate
FROM filled f
LEFT JOIN filled w ON w.currency_unit = f.currency_unit AND w.calendar_day = f.calendar_day - 7
LEFT JOIN filled m ON m.currency_unit = f.currency_unit AND m.calendar_day = f.calendar_day - 30"""

RATE_MONTHLY_SUMMARY = f"""{DAILY_CTE},
spreads AS (
    SELECT *, {number("transfer_buying")} AS buying, {number("transfer_selling")} AS selling
    FROM daily
),
months AS (
    SELECT currency_unit, date_trunc('month', rate_day)::DATE AS month_start, count(*) AS n_days,
        arg_min(rate, rate_day) AS open_rate, arg_max(rate, rate_day) AS close_rate,
        min(rate) AS low_rate, max(rate) AS high_rate, avg(rate) AS mean_rate,
        avg((selling - buying) / rate) FILTER (buying > 0 AND selling > 0) AS mean_spread
    FROM spreads GROUP BY ALL
)
SELECT m.*, m.close_rate / p.close_rate AS close_ratio
FROM months m LEFT JOIN months p
    ON p.currency_unit = m.currency_unit AND p.month_start + INTERVAL 1 MONTH = m.month_start"""

RATE_RISK_PROFILE = f"""{DAILY_CTE},
moves AS (
    SELECT currency_unit, rate_day, ln(rate / lag(rate) OVER w) AS move,
        1 - rate / max(rate) OVER w AS drawdown
    FROM daily WINDOW w AS (PARTITION BY currency_unit ORDER BY rate_day)
),
dollar AS (
    SELECT m.currency_unit, corr(m.move, u.move) AS usd_correlation
    FROM moves m JOIN moves u ON u.rate_day = m.rate_day AND u.currency_unit = 'USD'
    WHERE m.move IS NOT NULL AND u.move IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 20 AND count(DISTINCT m.move) > 1 AND count(DISTINCT u.move) > 1
)
SELECT currency_unit, count(move) AS n_moves, stddev_samp(move) AS volatility,
    max(drawdown) AS max_drawdown, usd_correlation
FROM moves LEFT JOIN dollar USING (currency_unit) GROUP BY ALL"""
