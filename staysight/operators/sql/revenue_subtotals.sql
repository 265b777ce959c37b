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
rows_ AS (
    SELECT country, city, room_type, CAST(date_trunc('month', booking_date) AS DATE) AS booking_month, booking_id, listing_id,
           coalesce(booking_amount, 0) + coalesce(cleaning_fee, 0) + coalesce(service_fee, 0) AS revenue
    FROM c
),
totals AS (
    SELECT 0 AS level, NULL AS country, NULL AS city, NULL AS room_type, CAST(NULL AS DATE) AS booking_month,
           count(booking_id) AS total_bookings, count(DISTINCT listing_id) AS booked_listings, sum(revenue) AS total_revenue
    FROM rows_ HAVING count(*) > 0
    UNION ALL
    SELECT 1, country, NULL, NULL, NULL, count(booking_id), count(DISTINCT listing_id), sum(revenue) FROM rows_ GROUP BY country
    UNION ALL
    SELECT 2, country, city, NULL, NULL, count(booking_id), count(DISTINCT listing_id), sum(revenue) FROM rows_ GROUP BY country, city
    UNION ALL
    SELECT 3, country, city, room_type, NULL, count(booking_id), count(DISTINCT listing_id), sum(revenue)
    FROM rows_ GROUP BY country, city, room_type
    UNION ALL
    SELECT 4, country, city, room_type, booking_month, count(booking_id), count(DISTINCT listing_id), sum(revenue)
    FROM rows_ GROUP BY country, city, room_type, booking_month
)
SELECT t.level, t.country, t.city, t.room_type, t.booking_month, t.total_bookings, t.booked_listings,
       CAST(t.total_revenue AS DECIMAL(38,2)) AS total_revenue,
       CAST(t.total_revenue AS DOUBLE) / nullif(CAST(p.total_revenue AS DOUBLE), 0) AS parent_share
FROM totals t LEFT JOIN totals p ON p.level = t.level - 1
    AND (p.level < 1 OR p.country IS NOT DISTINCT FROM t.country)
    AND (p.level < 2 OR p.city IS NOT DISTINCT FROM t.city)
    AND (p.level < 3 OR p.room_type IS NOT DISTINCT FROM t.room_type)
