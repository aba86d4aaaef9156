-- uses: atm_weekday_median_fill
SELECT atm_id, anchor_date, CAST(1 - rn AS INTEGER) AS step, date, withdrawals AS y
FROM (
  SELECT *, row_number() OVER (PARTITION BY atm_id ORDER BY date DESC) AS rn,
         max(date) OVER (PARTITION BY atm_id) AS anchor_date
  FROM atm_weekday_median_fill
)
WHERE rn <= 120
