-- uses: backtest_windows
WITH band AS (
  SELECT w.atm_id, w.anchor_date, h.step,
         min(w.y) AS lo, max(w.y) AS hi
  FROM backtest_windows w, range(1, 31) AS h(step)
  WHERE w.step IN (((h.step - 1) % 7) - 6, ((h.step - 1) % 7) - 13, ((h.step - 1) % 7) - 20, ((h.step - 1) % 7) - 27)
  GROUP BY w.atm_id, w.anchor_date, h.step
),
s AS (
  SELECT f.atm_id, f.anchor_date, CASE WHEN f.y BETWEEN b.lo AND b.hi THEN 1 ELSE 0 END AS c
  FROM backtest_windows f JOIN band b ON f.atm_id = b.atm_id AND f.anchor_date = b.anchor_date AND f.step = b.step
)
SELECT atm_id, count(DISTINCT anchor_date) AS windows, count(*) AS rows, sum(c) / count(*) AS coverage FROM s GROUP BY atm_id
UNION ALL
SELECT 'ALL', count(DISTINCT (atm_id, anchor_date)), count(*), sum(c) / count(*) FROM s
