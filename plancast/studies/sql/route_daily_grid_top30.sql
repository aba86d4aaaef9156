-- uses: route_daily_demand, top_routes
WITH kept AS (SELECT d.* FROM route_daily_demand d WHERE d.route IN (SELECT route FROM top_routes)),
b AS (SELECT min(booking_day) AS lo, max(booking_day) AS hi FROM kept),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS booking_day FROM b)
SELECT t.route, t.rank, d.booking_day, CAST(coalesce(k.legs, 0) AS BIGINT) AS legs
FROM top_routes t CROSS JOIN days d LEFT JOIN kept k ON k.route = t.route AND k.booking_day = d.booking_day
