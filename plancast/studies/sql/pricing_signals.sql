-- uses: route_weekly_forecast
WITH x AS (SELECT *, (point - mean7) / (mean7 + 1e-6) AS demand_index FROM route_weekly_forecast)
SELECT route, date, point, q90, demand_index,
       CASE WHEN demand_index >= 0.10 AND q90 - q10 <= 0.35 * point THEN 'raise_fare' WHEN demand_index <= -0.10 THEN 'lower_fare' ELSE 'hold_fare' END AS action,
       CASE WHEN demand_index >= 0.10 AND q90 - q10 <= 0.35 * point THEN 1.08 WHEN demand_index <= -0.10 THEN 0.94 ELSE 1.00 END AS fare_multiplier
FROM x
