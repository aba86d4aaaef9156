-- uses: route_weekly_forecast
SELECT date, route, point, q90, CAST(ceil(ceil(q90 / 0.85) / 180) AS INTEGER) AS aircraft,
       CAST(2 * ceil(ceil(q90 / 0.85) / 180) AS INTEGER) AS crew_pairs, CAST(4 * ceil(ceil(q90 / 0.85) / 180) AS INTEGER) AS crew_members
FROM route_weekly_forecast
