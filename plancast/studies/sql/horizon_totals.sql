-- uses: atm_latest_context
WITH n AS (SELECT atm_id, count(*) AS n_ctx FROM atm_latest_context GROUP BY atm_id),
f AS (
  SELECT c.atm_id, h.step,
         max(CASE WHEN c.step = CASE WHEN n.n_ctx < 7 THEN 0 ELSE ((h.step - 1) % 7) - 6 END THEN c.y END) AS point,
         max(CASE WHEN (n.n_ctx < 7 AND c.step = 0)
                    OR (n.n_ctx >= 7 AND c.step IN (((h.step - 1) % 7) - 6, ((h.step - 1) % 7) - 13, ((h.step - 1) % 7) - 20, ((h.step - 1) % 7) - 27))
                  THEN c.y END) AS q90
  FROM atm_latest_context c JOIN n ON c.atm_id = n.atm_id, range(1, 8) AS h(step)
  GROUP BY c.atm_id, h.step
)
SELECT atm_id, sum(point) AS sum_point, sum(q90) AS sum_q90, avg(point) AS mean_point, max(q90) AS max_q90
FROM f GROUP BY atm_id
