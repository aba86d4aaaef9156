-- uses: naive_baseline_forecasts
SELECT atm_id, model, anchor_date, step, date, point FROM naive_baseline_forecasts
WHERE model = 'seasonal_naive' AND step <= 7
