-- uses: sensor_minute_means
WITH p AS (SELECT *, (epoch_us(minute) - epoch_us(min(minute) OVER (PARTITION BY machine_id))) // 60000000 AS pos FROM sensor_minute_means),
w AS (
  SELECT *,
    last_value(CASE WHEN oil_temperature IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_oil_temperature, last_value(oil_temperature IGNORE NULLS) OVER fw AS pv_oil_temperature, first_value(CASE WHEN oil_temperature IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_oil_temperature, first_value(oil_temperature IGNORE NULLS) OVER bw AS nv_oil_temperature,
    last_value(CASE WHEN tp2 IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_tp2, last_value(tp2 IGNORE NULLS) OVER fw AS pv_tp2, first_value(CASE WHEN tp2 IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_tp2, first_value(tp2 IGNORE NULLS) OVER bw AS nv_tp2,
    last_value(CASE WHEN tp3 IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_tp3, last_value(tp3 IGNORE NULLS) OVER fw AS pv_tp3, first_value(CASE WHEN tp3 IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_tp3, first_value(tp3 IGNORE NULLS) OVER bw AS nv_tp3,
    last_value(CASE WHEN dv_pressure IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_dv_pressure, last_value(dv_pressure IGNORE NULLS) OVER fw AS pv_dv_pressure, first_value(CASE WHEN dv_pressure IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_dv_pressure, first_value(dv_pressure IGNORE NULLS) OVER bw AS nv_dv_pressure,
    last_value(CASE WHEN reservoirs IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_reservoirs, last_value(reservoirs IGNORE NULLS) OVER fw AS pv_reservoirs, first_value(CASE WHEN reservoirs IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_reservoirs, first_value(reservoirs IGNORE NULLS) OVER bw AS nv_reservoirs,
    last_value(CASE WHEN motor_current IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_motor_current, last_value(motor_current IGNORE NULLS) OVER fw AS pv_motor_current, first_value(CASE WHEN motor_current IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_motor_current, first_value(motor_current IGNORE NULLS) OVER bw AS nv_motor_current,
    last_value(CASE WHEN comp IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_comp, last_value(comp IGNORE NULLS) OVER fw AS pv_comp, first_value(CASE WHEN comp IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_comp, first_value(comp IGNORE NULLS) OVER bw AS nv_comp,
    last_value(CASE WHEN pressure_switch IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS pp_pressure_switch, last_value(pressure_switch IGNORE NULLS) OVER fw AS pv_pressure_switch, first_value(CASE WHEN pressure_switch IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS np_pressure_switch, first_value(pressure_switch IGNORE NULLS) OVER bw AS nv_pressure_switch
  FROM p
  WINDOW fw AS (PARTITION BY machine_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         bw AS (PARTITION BY machine_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT machine_id, minute,
       coalesce(oil_temperature, CASE WHEN pp_oil_temperature IS NOT NULL AND np_oil_temperature IS NOT NULL THEN pv_oil_temperature + (nv_oil_temperature - pv_oil_temperature) * (pos - pp_oil_temperature) / (np_oil_temperature - pp_oil_temperature) END, pv_oil_temperature, nv_oil_temperature) AS oil_temperature,
       coalesce(tp2, CASE WHEN pp_tp2 IS NOT NULL AND np_tp2 IS NOT NULL THEN pv_tp2 + (nv_tp2 - pv_tp2) * (pos - pp_tp2) / (np_tp2 - pp_tp2) END, pv_tp2, nv_tp2) AS tp2,
       coalesce(tp3, CASE WHEN pp_tp3 IS NOT NULL AND np_tp3 IS NOT NULL THEN pv_tp3 + (nv_tp3 - pv_tp3) * (pos - pp_tp3) / (np_tp3 - pp_tp3) END, pv_tp3, nv_tp3) AS tp3,
       coalesce(dv_pressure, CASE WHEN pp_dv_pressure IS NOT NULL AND np_dv_pressure IS NOT NULL THEN pv_dv_pressure + (nv_dv_pressure - pv_dv_pressure) * (pos - pp_dv_pressure) / (np_dv_pressure - pp_dv_pressure) END, pv_dv_pressure, nv_dv_pressure) AS dv_pressure,
       coalesce(reservoirs, CASE WHEN pp_reservoirs IS NOT NULL AND np_reservoirs IS NOT NULL THEN pv_reservoirs + (nv_reservoirs - pv_reservoirs) * (pos - pp_reservoirs) / (np_reservoirs - pp_reservoirs) END, pv_reservoirs, nv_reservoirs) AS reservoirs,
       coalesce(motor_current, CASE WHEN pp_motor_current IS NOT NULL AND np_motor_current IS NOT NULL THEN pv_motor_current + (nv_motor_current - pv_motor_current) * (pos - pp_motor_current) / (np_motor_current - pp_motor_current) END, pv_motor_current, nv_motor_current) AS motor_current,
       coalesce(comp, CASE WHEN pp_comp IS NOT NULL AND np_comp IS NOT NULL THEN pv_comp + (nv_comp - pv_comp) * (pos - pp_comp) / (np_comp - pp_comp) END, pv_comp, nv_comp) AS comp,
       coalesce(pressure_switch, CASE WHEN pp_pressure_switch IS NOT NULL AND np_pressure_switch IS NOT NULL THEN pv_pressure_switch + (nv_pressure_switch - pv_pressure_switch) * (pos - pp_pressure_switch) / (np_pressure_switch - pp_pressure_switch) END, pv_pressure_switch, nv_pressure_switch) AS pressure_switch
FROM w
