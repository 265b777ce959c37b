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
booked AS (
    SELECT city, country, CAST(date_trunc('month', booking_date) AS DATE) AS booking_month,
           CAST(sum(nights_booked) AS BIGINT) AS nights_booked, sum(rev) AS total_revenue
    FROM c WHERE booking_date IS NOT NULL GROUP BY ALL
),
offered AS (SELECT DISTINCT city, country, listing_id FROM lh WHERE listing_id IS NOT NULL),
supply AS (SELECT city, country, count(*) AS listings FROM offered GROUP BY ALL),
days AS (
    SELECT CAST(unnest(generate_series(min(booking_month), last_day(max(booking_month)), INTERVAL 1 DAY)) AS DATE) AS day FROM booked
),
closed AS (
    SELECT o.city, o.country, CAST(date_trunc('month', day) AS DATE) AS booking_month, count(DISTINCT (o.listing_id, day)) AS closed_nights
    FROM offered o JOIN listing_closures k USING (listing_id)
    JOIN days ON day >= k.first_day AND day <= coalesce(k.last_day, DATE '9999-01-01')
    GROUP BY ALL
),
joined AS (
    SELECT b.*, coalesce(s.listings, 0) AS listings, coalesce(k.closed_nights, 0) AS closed_nights,
           coalesce(s.listings, 0) * day(last_day(b.booking_month)) - coalesce(k.closed_nights, 0) AS available_nights
    FROM booked b
    LEFT JOIN supply s ON b.city IS NOT DISTINCT FROM s.city AND b.country IS NOT DISTINCT FROM s.country
    LEFT JOIN closed k ON b.city IS NOT DISTINCT FROM k.city AND b.country IS NOT DISTINCT FROM k.country AND b.booking_month = k.booking_month
)
SELECT city, country, booking_month, nights_booked, listings, closed_nights, available_nights, total_revenue,
       CAST(nights_booked AS DOUBLE) / nullif(available_nights, 0) AS occupancy_rate,
       CAST(total_revenue AS DOUBLE) / nullif(nights_booked, 0) AS revenue_per_night,
       CAST(total_revenue AS DOUBLE) / nullif(available_nights, 0) AS revenue_per_available_night
FROM joined
