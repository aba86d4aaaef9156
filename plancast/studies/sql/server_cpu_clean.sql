-- The text test also catches NaN values that isnan misses in some Parquet reads.
SELECT server_id, ts, CASE WHEN m < 0 THEN 0.0 WHEN m > 100 THEN 100.0 ELSE m END AS cpu_pct
FROM (
  SELECT server_id, ts, min(cpu_pct) AS m FROM server_cpu
  WHERE cpu_pct IS NOT NULL AND NOT isnan(cpu_pct) AND lower(CAST(cpu_pct AS VARCHAR)) <> 'nan'
  GROUP BY server_id, ts
)
