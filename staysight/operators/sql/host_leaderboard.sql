WITH stg_hosts AS (
    SELECT host_id,
           trim(host_name, ' ') AS host_name,
           CAST(host_since AS DATE) AS host_since,
           CASE WHEN is_superhost = 't' THEN TRUE WHEN is_superhost = 'f' THEN FALSE END AS is_superhost,
           CAST(coalesce(response_rate, 0) AS DECIMAL(5,2)) AS response_rate,
           CAST(created_at AS TIMESTAMP) AS created_at
    FROM hosts
),
stg_listings AS (
    SELECT listing_id, host_id, property_type, room_type, city, country,
           CAST(coalesce(accommodates, 0) AS INTEGER) AS accommodates,
           bedrooms, bathrooms, price_per_night,
           CAST(created_at AS TIMESTAMP) AS created_at
    FROM listings
),
stg_bookings AS (
    SELECT booking_id, listing_id, CAST(booking_date AS DATE) AS booking_date, nights_booked,
           booking_amount, cleaning_fee, service_fee, booking_status,
           CAST(created_at AS TIMESTAMP) AS created_at
    FROM bookings
),
lh AS (
    SELECT l.listing_id, l.property_type, l.room_type, l.city, l.country, l.price_per_night,
           h.host_id, h.host_name, h.is_superhost, h.response_rate
    FROM stg_listings l JOIN stg_hosts h ON l.host_id = h.host_id
),
e AS (
    SELECT b.booking_id, b.booking_date, b.nights_booked, b.booking_amount, b.cleaning_fee,
           b.service_fee, b.booking_status, lh.listing_id, lh.property_type, lh.room_type,
           lh.city, lh.country, lh.host_name, lh.is_superhost, lh.response_rate,
           lh.price_per_night, lh.host_id,
           CAST(b.booking_amount + b.cleaning_fee + b.service_fee AS DECIMAL(20,2)) AS rev
    FROM stg_bookings b JOIN lh ON b.listing_id = lh.listing_id
),
c AS (SELECT * FROM e WHERE booking_status = 'confirmed'),
rbh AS (
    SELECT host_name, is_superhost, city, country, count(booking_id) AS total_bookings,
           count(DISTINCT listing_id) AS total_listings,
           CAST(sum(nights_booked) AS BIGINT) AS total_nights_booked,
           CAST(sum(CASE WHEN booking_status = 'confirmed' THEN rev ELSE 0 END) AS DECIMAL(28,2)) AS confirmed_revenue,
           CASE WHEN count(booking_id) > 0 THEN CAST((2000 * sum(CASE WHEN booking_status = 'cancelled' THEN 1 ELSE 0 END) + count(booking_id)) // (2 * count(booking_id)) AS DOUBLE) / 10 END AS cancellation_rate_pct,
           CASE WHEN count(rev) > 0 THEN CAST(sign(sum(rev)) * ((2 * abs(CAST(sum(rev) * 100 AS HUGEINT)) + count(rev)) // (2 * count(rev))) AS DOUBLE) / 100 END AS avg_booking_value,
           CASE WHEN count(response_rate) > 0 THEN CAST((2 * CAST(sum(response_rate) * 100 AS HUGEINT) + 10 * count(response_rate)) // (20 * count(response_rate)) AS DOUBLE) / 10 END AS avg_response_rate
    FROM e GROUP BY host_name, is_superhost, city, country
)
SELECT host_name, is_superhost, city, country, total_bookings, confirmed_revenue,
       cancellation_rate_pct, avg_response_rate,
       CAST(CASE WHEN top <> 0 THEN sign(confirmed_revenue) * sign(top) * ((2 * abs(CAST(confirmed_revenue * 10000 AS HUGEINT)) + abs(CAST(top * 100 AS HUGEINT))) // (2 * abs(CAST(top * 100 AS HUGEINT)))) END AS BIGINT) AS revenue_bar_pct,
       coalesce(cancellation_rate_pct > 8, FALSE) AS cancellation_alert,
       CASE WHEN is_superhost THEN 'Superhost' ELSE 'Regular' END AS host_label
FROM rbh, (SELECT max(confirmed_revenue) AS top FROM rbh)
