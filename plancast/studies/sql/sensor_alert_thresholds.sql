-- uses: sensor_minute_fill
SELECT machine_id, count(*) AS observations,
       quantile_cont(oil_temperature, 0.990) AS warning, quantile_cont(oil_temperature, 0.995) AS critical
FROM (
  SELECT machine_id, oil_temperature, row_number() OVER (PARTITION BY machine_id ORDER BY minute DESC) AS rn
  FROM sensor_minute_fill WHERE oil_temperature IS NOT NULL
) WHERE rn <= 10080
GROUP BY machine_id
