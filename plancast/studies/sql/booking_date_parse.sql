SELECT book_ref, ts AS book_ts, CAST(ts AS DATE) AS book_day, ts IS NOT NULL AS parsed, total_amount
FROM (
  SELECT book_ref, total_amount,
         CASE WHEN regexp_full_match(book_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}')
              THEN try_strptime(substr(book_date, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM bookings
)
