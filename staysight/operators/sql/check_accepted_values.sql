SELECT booking_status, count(*) AS rows FROM bookings
WHERE booking_status IS NOT NULL AND booking_status NOT IN ('confirmed', 'cancelled', 'pending')
GROUP BY booking_status
