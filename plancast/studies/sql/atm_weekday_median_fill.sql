-- uses: atm_daily_clean
WITH bounds AS (SELECT atm_id, min(date) AS lo, max(date) AS hi FROM atm_daily_clean GROUP BY atm_id),
grid AS (SELECT atm_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
j AS (
  SELECT g.atm_id, g.date, c.withdrawals AS w, c.cash_level, c.holiday_flag, c.special_event_flag,
         c.atm_id IS NULL AS added
  FROM grid g LEFT JOIN atm_daily_clean c ON g.atm_id = c.atm_id AND g.date = c.date
),
m AS (
  SELECT *, median(w) OVER (PARTITION BY atm_id, isodow(date)) AS mwd,
            median(w) OVER (PARTITION BY atm_id) AS mall
  FROM j
)
SELECT atm_id, date,
       coalesce(w, mwd, mall) AS withdrawals,
       coalesce(cash_level,
                last_value(cash_level IGNORE NULLS) OVER (PARTITION BY atm_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(cash_level IGNORE NULLS) OVER (PARTITION BY atm_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
                3 * mall) AS cash_level,
       coalesce(holiday_flag, 0) AS holiday_flag,
       coalesce(special_event_flag, 0) AS special_event_flag,
       (added OR w IS NULL) AS filled
FROM m
