SELECT atm_id, date, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       sin(2 * pi() * (isodow(date) - 1) / 7) AS wd_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS wd_cos,
       sin(2 * pi() * month(date) / 12) AS m_sin, cos(2 * pi() * month(date) / 12) AS m_cos,
       day(date) / 31 AS day_frac, month(date) / 12 AS month_frac, isodow(date) - 1 >= 5 AS weekend
FROM (SELECT DISTINCT atm_id, date FROM atm_days)
