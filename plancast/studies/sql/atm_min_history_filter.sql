-- uses: atm_weekday_median_fill
SELECT atm_id, date, withdrawals, cash_level, holiday_flag, special_event_flag, filled
FROM (SELECT *, count(*) OVER (PARTITION BY atm_id) AS n FROM atm_weekday_median_fill)
WHERE n >= 180
