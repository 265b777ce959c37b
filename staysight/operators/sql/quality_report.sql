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
c AS (SELECT * FROM e WHERE booking_status = 'confirmed')
SELECT relation, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
SELECT 'hosts' AS relation, 'host_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT host_id FROM hosts WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'listings' AS relation, 'listing_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT listing_id FROM listings WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'bookings' AS relation, 'booking_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT booking_id FROM bookings WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_hosts' AS relation, 'host_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT host_id FROM stg_hosts WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_listings' AS relation, 'listing_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT listing_id FROM stg_listings WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_bookings' AS relation, 'booking_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT booking_id FROM stg_bookings WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'hosts', 'host_id', 'not_null', (SELECT count(*) FROM hosts WHERE host_id IS NULL)
UNION ALL
SELECT 'listings', 'listing_id', 'not_null', (SELECT count(*) FROM listings WHERE listing_id IS NULL)
UNION ALL
SELECT 'listings', 'host_id', 'not_null', (SELECT count(*) FROM listings WHERE host_id IS NULL)
UNION ALL
SELECT 'bookings', 'booking_id', 'not_null', (SELECT count(*) FROM bookings WHERE booking_id IS NULL)
UNION ALL
SELECT 'bookings', 'listing_id', 'not_null', (SELECT count(*) FROM bookings WHERE listing_id IS NULL)
UNION ALL
SELECT 'stg_hosts', 'host_id', 'not_null', (SELECT count(*) FROM stg_hosts WHERE host_id IS NULL)
UNION ALL
SELECT 'stg_listings', 'listing_id', 'not_null', (SELECT count(*) FROM stg_listings WHERE listing_id IS NULL)
UNION ALL
SELECT 'stg_listings', 'host_id', 'not_null', (SELECT count(*) FROM stg_listings WHERE host_id IS NULL)
UNION ALL
SELECT 'stg_bookings', 'booking_id', 'not_null', (SELECT count(*) FROM stg_bookings WHERE booking_id IS NULL)
UNION ALL
SELECT 'stg_bookings', 'listing_id', 'not_null', (SELECT count(*) FROM stg_bookings WHERE listing_id IS NULL)
UNION ALL
SELECT 'int_listings_hosts', 'listing_id', 'not_null', (SELECT count(*) FROM lh WHERE listing_id IS NULL)
UNION ALL
SELECT 'int_listings_hosts', 'host_id', 'not_null', (SELECT count(*) FROM lh WHERE host_id IS NULL)
UNION ALL
SELECT 'int_bookings_enriched', 'booking_id', 'not_null', (SELECT count(*) FROM e WHERE booking_id IS NULL)
UNION ALL
SELECT 'int_bookings_enriched', 'listing_id', 'not_null', (SELECT count(*) FROM e WHERE listing_id IS NULL)
UNION ALL
SELECT 'bookings', 'booking_status', 'accepted_values', (SELECT count(DISTINCT booking_status) FROM bookings WHERE booking_status IS NOT NULL AND booking_status NOT IN ('confirmed', 'cancelled', 'pending'))
)
