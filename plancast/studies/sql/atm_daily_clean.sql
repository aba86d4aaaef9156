-- The text test catches NaN values that isnan misses in some Parquet reads.
SELECT atm_id, date,
       SUM(CASE WHEN total_withdrawals IS NOT NULL AND lower(CAST(total_withdrawals AS VARCHAR)) <> 'nan' THEN total_withdrawals END) AS withdrawals,
       MAX(holiday_flag) AS holiday_flag,
       MAX(special_event_flag) AS special_event_flag,
       AVG(CASE WHEN lower(CAST(previous_day_cash_level AS VARCHAR)) <> 'nan' THEN previous_day_cash_level END) AS cash_level
FROM (SELECT DISTINCT * FROM atm_days)
GROUP BY atm_id, date
