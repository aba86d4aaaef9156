-- uses: server_cpu_grid
SELECT server_id, ts,
       sin(2 * pi() * (hour(ts) * 60 + minute(ts)) / 1440) AS mod_sin, cos(2 * pi() * (hour(ts) * 60 + minute(ts)) / 1440) AS mod_cos,
       sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
       CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
       sin(2 * pi() * (isodow(ts) - 1) / 7) AS wd_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS wd_cos,
       isodow(ts) - 1 >= 5 AS weekend
FROM server_cpu_grid
