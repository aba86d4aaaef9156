SELECT booking_day, route, count(*) AS legs FROM (
  SELECT CAST(try_strptime(substr(b.book_date, 1, 10), '%Y-%m-%d') AS DATE) AS booking_day,
         f.departure_airport || '-' || f.arrival_airport AS route
  FROM bookings b
  JOIN tickets t ON t.book_ref = b.book_ref
  JOIN ticket_legs l ON l.ticket_no = t.ticket_no
  JOIN flights f ON f.flight_id = l.flight_id
) WHERE booking_day IS NOT NULL
GROUP BY booking_day, route
