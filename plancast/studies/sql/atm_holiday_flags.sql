-- uses: atm_weekday_median_fill, holiday_calendar
SELECT f.atm_id, f.date, (c.holiday IS NOT NULL OR f.holiday_flag = 1) AS is_holiday, c.holiday AS calendar_holiday
FROM atm_weekday_median_fill f LEFT JOIN holiday_calendar c ON f.date = c.date
