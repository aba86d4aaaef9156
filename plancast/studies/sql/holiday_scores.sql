-- uses: backtest_windows, naive_baseline_forecasts, holiday_calendar
SELECT f.atm_id, f.anchor_date, count(*) AS n, avg(abs(f.point - w.y)) AS mae,
       sum(abs(f.point - w.y)) / (sum(abs(w.y)) + 1e-8) AS wmape, avg(w.y) AS mean_actual, avg(f.point) AS mean_forecast
FROM naive_baseline_forecasts f
JOIN backtest_windows w ON w.atm_id = f.atm_id AND w.anchor_date = f.anchor_date AND w.step = f.step
WHERE f.model = 'seasonal_naive' AND f.date IN (SELECT date FROM holiday_calendar)
GROUP BY f.atm_id, f.anchor_date
