-- The text test catches NaN values that isnan misses in some Parquet reads.
WITH r AS (SELECT *, date_trunc('minute', ts) AS minute FROM sensor_readings WHERE ts IS NOT NULL),
m AS (
SELECT machine_id, minute, count(*) AS n_readings,
       avg(CASE WHEN lower(CAST(oil_temperature AS VARCHAR)) <> 'nan' THEN oil_temperature END) AS oil_temperature,
       avg(CASE WHEN lower(CAST(tp2 AS VARCHAR)) <> 'nan' THEN tp2 END) AS tp2,
       avg(CASE WHEN lower(CAST(tp3 AS VARCHAR)) <> 'nan' THEN tp3 END) AS tp3,
       avg(CASE WHEN lower(CAST(dv_pressure AS VARCHAR)) <> 'nan' THEN dv_pressure END) AS dv_pressure,
       avg(CASE WHEN lower(CAST(reservoirs AS VARCHAR)) <> 'nan' THEN reservoirs END) AS reservoirs,
       avg(CASE WHEN lower(CAST(motor_current AS VARCHAR)) <> 'nan' THEN motor_current END) AS motor_current,
       avg(CASE WHEN lower(CAST(comp AS VARCHAR)) <> 'nan' THEN comp END) AS comp,
       avg(CASE WHEN lower(CAST(pressure_switch AS VARCHAR)) <> 'nan' THEN pressure_switch END) AS pressure_switch
FROM r GROUP BY machine_id, minute
),
b AS (SELECT machine_id, min(minute) AS lo, max(minute) AS hi FROM m GROUP BY machine_id),
g AS (SELECT machine_id, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM b)
SELECT g.machine_id, g.minute, coalesce(m.n_readings, 0) AS n_readings, m.oil_temperature, m.tp2, m.tp3, m.dv_pressure, m.reservoirs, m.motor_current, m.comp, m.pressure_switch
FROM g LEFT JOIN m ON m.machine_id IS NOT DISTINCT FROM g.machine_id AND m.minute = g.minute
