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
)
SELECT 'hosts' AS relation, 'host_id' AS column_name, CAST(host_id AS BIGINT) AS value, count(*) AS occurrences FROM hosts WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(*) > 1
UNION ALL
SELECT 'listings' AS relation, 'listing_id' AS column_name, CAST(listing_id AS BIGINT) AS value, count(*) AS occurrences FROM listings WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1
UNION ALL
SELECT 'bookings' AS relation, 'booking_id' AS column_name, CAST(booking_id AS BIGINT) AS value, count(*) AS occurrences FROM bookings WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_hosts' AS relation, 'host_id' AS column_name, CAST(host_id AS BIGINT) AS value, count(*) AS occurrences FROM stg_hosts WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_listings' AS relation, 'listing_id' AS column_name, CAST(listing_id AS BIGINT) AS value, count(*) AS occurrences FROM stg_listings WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_bookings' AS relation, 'booking_id' AS column_name, CAST(booking_id AS BIGINT) AS value, count(*) AS occurrences FROM stg_bookings WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1
