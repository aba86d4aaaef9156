-- uses: baseline_scores
SELECT atm_id, model, mean_wmape, std_wmape, anchors,
       row_number() OVER (PARTITION BY atm_id ORDER BY mean_wmape ASC NULLS LAST, model) = 1 AS best
FROM (
  SELECT atm_id, model, avg(wmape) AS mean_wmape, stddev_samp(wmape) AS std_wmape, count(*) AS anchors
  FROM baseline_scores WHERE horizon = 30 GROUP BY atm_id, model
)
