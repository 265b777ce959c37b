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
daily AS (
    SELECT listing_id, exported_on, max(price_per_night) AS price FROM listing_prices
    WHERE listing_id IS NOT NULL AND exported_on IS NOT NULL AND price_per_night IS NOT NULL GROUP BY ALL
),
marked AS (SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY exported_on) AS before FROM daily),
history AS (
    SELECT listing_id, exported_on AS valid_from,
           CAST(lead(exported_on) OVER (PARTITION BY listing_id ORDER BY exported_on) - 1 AS DATE) AS valid_to,
           price AS price_per_night, before AS previous_price
    FROM marked WHERE before IS DISTINCT FROM price
),
first_price AS (SELECT listing_id, arg_min(price_per_night, valid_from) AS price FROM history GROUP BY ALL),
days AS (SELECT city, country, listing_id, booking_date, CAST(booking_date - INTERVAL 1 MONTH AS DATE) AS earlier FROM c WHERE booking_date IS NOT NULL),
priced AS (
    SELECT d.city, d.country, CAST(date_trunc('month', d.booking_date) AS DATE) AS booking_month,
           coalesce(n.price_per_night, f.price) AS now, coalesce(b.price_per_night, f.price) AS before
    FROM days d JOIN first_price f USING (listing_id)
    LEFT JOIN history n ON n.listing_id = d.listing_id AND d.booking_date >= n.valid_from AND d.booking_date <= coalesce(n.valid_to, DATE '9999-01-01')
    LEFT JOIN history b ON b.listing_id = d.listing_id AND d.earlier >= b.valid_from AND d.earlier <= coalesce(b.valid_to, DATE '9999-01-01')
),
monthly AS (
    SELECT city, country, booking_month, count(*) AS bookings,
           CAST(sum(now) AS DOUBLE) / count(*) AS avg_price, CAST(sum(before) AS DOUBLE) / count(*) AS avg_price_before
    FROM priced GROUP BY ALL
)
SELECT m.*, m.avg_price / nullif(m.avg_price_before, 0) AS price_index, m.avg_price_before / nullif(p.avg_price, 0) AS mix_index
FROM monthly m LEFT JOIN monthly p ON m.city IS NOT DISTINCT FROM p.city AND m.country IS NOT DISTINCT FROM p.country
    AND p.booking_month = m.booking_month - INTERVAL 1 MONTH
