SELECT 'bookings_overview' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
cl AS (
    SELECT source_file, line_no, landed_at,
           booking_id AS r_booking_id, listing_id AS r_listing_id, booking_date AS r_booking_date,
           nights_booked AS r_nights_booked, booking_amount AS r_booking_amount, cleaning_fee AS r_cleaning_fee,
           service_fee AS r_service_fee, booking_status AS r_booking_status, created_at AS r_created_at,
           nullif(trim(booking_id, ' '), '') AS s_booking_id, nullif(trim(listing_id, ' '), '') AS s_listing_id,
           nullif(trim(booking_date, ' '), '') AS s_booking_date, nullif(trim(nights_booked, ' '), '') AS s_nights_booked,
           nullif(trim(booking_amount, ' '), '') AS s_booking_amount, nullif(trim(cleaning_fee, ' '), '') AS s_cleaning_fee,
           nullif(trim(service_fee, ' '), '') AS s_service_fee, nullif(trim(booking_status, ' '), '') AS s_booking_status,
           nullif(trim(created_at, ' '), '') AS s_created_at
    FROM booking_landing
),
ty AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_booking_id, '[0-9]+') THEN TRY_CAST(s_booking_id AS BIGINT) END AS booking_id,
           CASE WHEN regexp_full_match(s_listing_id, '[0-9]+') THEN TRY_CAST(s_listing_id AS BIGINT) END AS listing_id,
           CASE WHEN regexp_full_match(s_booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s_booking_date AS DATE) END AS booking_date,
           CASE WHEN regexp_full_match(s_nights_booked, '-?[0-9]+') THEN TRY_CAST(s_nights_booked AS INTEGER) END AS nights_booked,
           CASE WHEN regexp_full_match(s_booking_amount, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_booking_amount AS DECIMAL(18,2)) END AS booking_amount,
           CASE WHEN regexp_full_match(s_cleaning_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_cleaning_fee AS DECIMAL(18,2)) END AS cleaning_fee,
           CASE WHEN regexp_full_match(s_service_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_service_fee AS DECIMAL(18,2)) END AS service_fee,
           CASE WHEN s_booking_status IN ('confirmed', 'cancelled', 'pending') THEN s_booking_status END AS booking_status,
           CASE WHEN regexp_full_match(s_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(s_created_at AS TIMESTAMP) END AS created_at
    FROM cl
),
chk AS (
    SELECT *,
           CASE WHEN booking_id IS NULL THEN 'booking_id'
                WHEN listing_id IS NULL THEN 'listing_id'
                WHEN s_booking_date IS NOT NULL AND booking_date IS NULL THEN 'booking_date'
                WHEN s_nights_booked IS NOT NULL AND nights_booked IS NULL THEN 'nights_booked'
                WHEN s_booking_amount IS NOT NULL AND booking_amount IS NULL THEN 'booking_amount'
                WHEN s_cleaning_fee IS NOT NULL AND cleaning_fee IS NULL THEN 'cleaning_fee'
                WHEN s_service_fee IS NOT NULL AND service_fee IS NULL THEN 'service_fee'
                WHEN s_booking_status IS NOT NULL AND booking_status IS NULL THEN 'booking_status'
                WHEN s_created_at IS NOT NULL AND created_at IS NULL THEN 'created_at' END AS bad_column
    FROM ty
),
v AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 0 AS landed, CAST(NULL AS TIMESTAMPTZ) AS landed_at, CAST(NULL AS VARCHAR) AS source_file,
           CAST(NULL AS BIGINT) AS line_no, 'bookings' AS origin
    FROM stg_bookings WHERE booking_id IS NOT NULL
    UNION ALL
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 1, landed_at, source_file, line_no, source_file FROM chk WHERE bad_column IS NULL AND CAST(timezone('UTC', landed_at) AS DATE) <= DATE '2025-07-10'
),
state AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at FROM v
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed DESC, landed_at DESC NULLS LAST,
        source_file DESC NULLS LAST, line_no DESC NULLS LAST, created_at DESC NULLS LAST,
        listing_id DESC NULLS LAST, booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST,
        booking_amount DESC NULLS LAST, cleaning_fee DESC NULLS LAST, service_fee DESC NULLS LAST,
        booking_status DESC NULLS LAST, origin DESC NULLS LAST) = 1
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
    FROM state b JOIN lh ON b.listing_id = lh.listing_id
),
c AS (SELECT * FROM e WHERE booking_status = 'confirmed')
SELECT booking_id, listing_id, booking_date, year(booking_date) AS booking_year,
       month(booking_date) AS booking_month, strftime(booking_date, '%b') AS booking_month_name,
       strftime(booking_date, '%a') AS booking_day_of_week, nights_booked, city, country,
       property_type, room_type, host_name, is_superhost, response_rate,
       price_per_night AS listed_price_per_night, booking_amount, cleaning_fee, service_fee,
       rev AS total_revenue,
       CAST(CASE WHEN nights_booked <> 0 THEN sign(rev) * sign(nights_booked) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) + abs(nights_booked)) // (2 * abs(nights_booked))) END AS DECIMAL(38,0)) / 100 AS revenue_per_night,
       booking_status,
       CASE WHEN booking_status = 'confirmed' THEN 1 ELSE 0 END AS is_confirmed,
       CASE WHEN booking_status = 'cancelled' THEN 1 ELSE 0 END AS is_cancelled,
       CASE WHEN booking_status = 'pending' THEN 1 ELSE 0 END AS is_pending,
       CASE WHEN price_per_night < 50 THEN 'Budget' WHEN price_per_night < 150 THEN 'Mid-range'
            WHEN price_per_night < 300 THEN 'Premium' ELSE 'Luxury' END AS price_tier
FROM e
)
UNION ALL
SELECT 'booking_summary' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
cl AS (
    SELECT source_file, line_no, landed_at,
           booking_id AS r_booking_id, listing_id AS r_listing_id, booking_date AS r_booking_date,
           nights_booked AS r_nights_booked, booking_amount AS r_booking_amount, cleaning_fee AS r_cleaning_fee,
           service_fee AS r_service_fee, booking_status AS r_booking_status, created_at AS r_created_at,
           nullif(trim(booking_id, ' '), '') AS s_booking_id, nullif(trim(listing_id, ' '), '') AS s_listing_id,
           nullif(trim(booking_date, ' '), '') AS s_booking_date, nullif(trim(nights_booked, ' '), '') AS s_nights_booked,
           nullif(trim(booking_amount, ' '), '') AS s_booking_amount, nullif(trim(cleaning_fee, ' '), '') AS s_cleaning_fee,
           nullif(trim(service_fee, ' '), '') AS s_service_fee, nullif(trim(booking_status, ' '), '') AS s_booking_status,
           nullif(trim(created_at, ' '), '') AS s_created_at
    FROM booking_landing
),
ty AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_booking_id, '[0-9]+') THEN TRY_CAST(s_booking_id AS BIGINT) END AS booking_id,
           CASE WHEN regexp_full_match(s_listing_id, '[0-9]+') THEN TRY_CAST(s_listing_id AS BIGINT) END AS listing_id,
           CASE WHEN regexp_full_match(s_booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s_booking_date AS DATE) END AS booking_date,
           CASE WHEN regexp_full_match(s_nights_booked, '-?[0-9]+') THEN TRY_CAST(s_nights_booked AS INTEGER) END AS nights_booked,
           CASE WHEN regexp_full_match(s_booking_amount, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_booking_amount AS DECIMAL(18,2)) END AS booking_amount,
           CASE WHEN regexp_full_match(s_cleaning_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_cleaning_fee AS DECIMAL(18,2)) END AS cleaning_fee,
           CASE WHEN regexp_full_match(s_service_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_service_fee AS DECIMAL(18,2)) END AS service_fee,
           CASE WHEN s_booking_status IN ('confirmed', 'cancelled', 'pending') THEN s_booking_status END AS booking_status,
           CASE WHEN regexp_full_match(s_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(s_created_at AS TIMESTAMP) END AS created_at
    FROM cl
),
chk AS (
    SELECT *,
           CASE WHEN booking_id IS NULL THEN 'booking_id'
                WHEN listing_id IS NULL THEN 'listing_id'
                WHEN s_booking_date IS NOT NULL AND booking_date IS NULL THEN 'booking_date'
                WHEN s_nights_booked IS NOT NULL AND nights_booked IS NULL THEN 'nights_booked'
                WHEN s_booking_amount IS NOT NULL AND booking_amount IS NULL THEN 'booking_amount'
                WHEN s_cleaning_fee IS NOT NULL AND cleaning_fee IS NULL THEN 'cleaning_fee'
                WHEN s_service_fee IS NOT NULL AND service_fee IS NULL THEN 'service_fee'
                WHEN s_booking_status IS NOT NULL AND booking_status IS NULL THEN 'booking_status'
                WHEN s_created_at IS NOT NULL AND created_at IS NULL THEN 'created_at' END AS bad_column
    FROM ty
),
v AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 0 AS landed, CAST(NULL AS TIMESTAMPTZ) AS landed_at, CAST(NULL AS VARCHAR) AS source_file,
           CAST(NULL AS BIGINT) AS line_no, 'bookings' AS origin
    FROM stg_bookings WHERE booking_id IS NOT NULL
    UNION ALL
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 1, landed_at, source_file, line_no, source_file FROM chk WHERE bad_column IS NULL AND CAST(timezone('UTC', landed_at) AS DATE) <= DATE '2025-07-10'
),
state AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at FROM v
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed DESC, landed_at DESC NULLS LAST,
        source_file DESC NULLS LAST, line_no DESC NULLS LAST, created_at DESC NULLS LAST,
        listing_id DESC NULLS LAST, booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST,
        booking_amount DESC NULLS LAST, cleaning_fee DESC NULLS LAST, service_fee DESC NULLS LAST,
        booking_status DESC NULLS LAST, origin DESC NULLS LAST) = 1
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
    FROM state b JOIN lh ON b.listing_id = lh.listing_id
),
c AS (SELECT * FROM e WHERE booking_status = 'confirmed')
SELECT city, country, count(booking_id) AS total_bookings,
       CAST(sum(rev) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(booking_amount) AS DOUBLE) / nullif(count(booking_amount), 0) AS avg_booking_amount, CAST(sum(nights_booked) AS DOUBLE) / nullif(count(nights_booked), 0) AS avg_nights
FROM c GROUP BY city, country
)
UNION ALL
SELECT 'city_performance' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
cl AS (
    SELECT source_file, line_no, landed_at,
           booking_id AS r_booking_id, listing_id AS r_listing_id, booking_date AS r_booking_date,
           nights_booked AS r_nights_booked, booking_amount AS r_booking_amount, cleaning_fee AS r_cleaning_fee,
           service_fee AS r_service_fee, booking_status AS r_booking_status, created_at AS r_created_at,
           nullif(trim(booking_id, ' '), '') AS s_booking_id, nullif(trim(listing_id, ' '), '') AS s_listing_id,
           nullif(trim(booking_date, ' '), '') AS s_booking_date, nullif(trim(nights_booked, ' '), '') AS s_nights_booked,
           nullif(trim(booking_amount, ' '), '') AS s_booking_amount, nullif(trim(cleaning_fee, ' '), '') AS s_cleaning_fee,
           nullif(trim(service_fee, ' '), '') AS s_service_fee, nullif(trim(booking_status, ' '), '') AS s_booking_status,
           nullif(trim(created_at, ' '), '') AS s_created_at
    FROM booking_landing
),
ty AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_booking_id, '[0-9]+') THEN TRY_CAST(s_booking_id AS BIGINT) END AS booking_id,
           CASE WHEN regexp_full_match(s_listing_id, '[0-9]+') THEN TRY_CAST(s_listing_id AS BIGINT) END AS listing_id,
           CASE WHEN regexp_full_match(s_booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s_booking_date AS DATE) END AS booking_date,
           CASE WHEN regexp_full_match(s_nights_booked, '-?[0-9]+') THEN TRY_CAST(s_nights_booked AS INTEGER) END AS nights_booked,
           CASE WHEN regexp_full_match(s_booking_amount, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_booking_amount AS DECIMAL(18,2)) END AS booking_amount,
           CASE WHEN regexp_full_match(s_cleaning_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_cleaning_fee AS DECIMAL(18,2)) END AS cleaning_fee,
           CASE WHEN regexp_full_match(s_service_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_service_fee AS DECIMAL(18,2)) END AS service_fee,
           CASE WHEN s_booking_status IN ('confirmed', 'cancelled', 'pending') THEN s_booking_status END AS booking_status,
           CASE WHEN regexp_full_match(s_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(s_created_at AS TIMESTAMP) END AS created_at
    FROM cl
),
chk AS (
    SELECT *,
           CASE WHEN booking_id IS NULL THEN 'booking_id'
                WHEN listing_id IS NULL THEN 'listing_id'
                WHEN s_booking_date IS NOT NULL AND booking_date IS NULL THEN 'booking_date'
                WHEN s_nights_booked IS NOT NULL AND nights_booked IS NULL THEN 'nights_booked'
                WHEN s_booking_amount IS NOT NULL AND booking_amount IS NULL THEN 'booking_amount'
                WHEN s_cleaning_fee IS NOT NULL AND cleaning_fee IS NULL THEN 'cleaning_fee'
                WHEN s_service_fee IS NOT NULL AND service_fee IS NULL THEN 'service_fee'
                WHEN s_booking_status IS NOT NULL AND booking_status IS NULL THEN 'booking_status'
                WHEN s_created_at IS NOT NULL AND created_at IS NULL THEN 'created_at' END AS bad_column
    FROM ty
),
v AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 0 AS landed, CAST(NULL AS TIMESTAMPTZ) AS landed_at, CAST(NULL AS VARCHAR) AS source_file,
           CAST(NULL AS BIGINT) AS line_no, 'bookings' AS origin
    FROM stg_bookings WHERE booking_id IS NOT NULL
    UNION ALL
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 1, landed_at, source_file, line_no, source_file FROM chk WHERE bad_column IS NULL AND CAST(timezone('UTC', landed_at) AS DATE) <= DATE '2025-07-10'
),
state AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at FROM v
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed DESC, landed_at DESC NULLS LAST,
        source_file DESC NULLS LAST, line_no DESC NULLS LAST, created_at DESC NULLS LAST,
        listing_id DESC NULLS LAST, booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST,
        booking_amount DESC NULLS LAST, cleaning_fee DESC NULLS LAST, service_fee DESC NULLS LAST,
        booking_status DESC NULLS LAST, origin DESC NULLS LAST) = 1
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
    FROM state b JOIN lh ON b.listing_id = lh.listing_id
),
c AS (SELECT * FROM e WHERE booking_status = 'confirmed')
SELECT city, country, CAST(sum(price_per_night) AS DOUBLE) / nullif(count(price_per_night), 0) AS avg_price_per_night,
       count(booking_id) AS total_bookings, CAST(sum(coalesce(booking_amount, 0) + coalesce(cleaning_fee, 0) + coalesce(service_fee, 0)) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(nights_booked) AS DOUBLE) / nullif(count(nights_booked), 0) AS avg_nights_booked
FROM c GROUP BY city, country
)
UNION ALL
SELECT 'superhost_performance' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
cl AS (
    SELECT source_file, line_no, landed_at,
           booking_id AS r_booking_id, listing_id AS r_listing_id, booking_date AS r_booking_date,
           nights_booked AS r_nights_booked, booking_amount AS r_booking_amount, cleaning_fee AS r_cleaning_fee,
           service_fee AS r_service_fee, booking_status AS r_booking_status, created_at AS r_created_at,
           nullif(trim(booking_id, ' '), '') AS s_booking_id, nullif(trim(listing_id, ' '), '') AS s_listing_id,
           nullif(trim(booking_date, ' '), '') AS s_booking_date, nullif(trim(nights_booked, ' '), '') AS s_nights_booked,
           nullif(trim(booking_amount, ' '), '') AS s_booking_amount, nullif(trim(cleaning_fee, ' '), '') AS s_cleaning_fee,
           nullif(trim(service_fee, ' '), '') AS s_service_fee, nullif(trim(booking_status, ' '), '') AS s_booking_status,
           nullif(trim(created_at, ' '), '') AS s_created_at
    FROM booking_landing
),
ty AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_booking_id, '[0-9]+') THEN TRY_CAST(s_booking_id AS BIGINT) END AS booking_id,
           CASE WHEN regexp_full_match(s_listing_id, '[0-9]+') THEN TRY_CAST(s_listing_id AS BIGINT) END AS listing_id,
           CASE WHEN regexp_full_match(s_booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s_booking_date AS DATE) END AS booking_date,
           CASE WHEN regexp_full_match(s_nights_booked, '-?[0-9]+') THEN TRY_CAST(s_nights_booked AS INTEGER) END AS nights_booked,
           CASE WHEN regexp_full_match(s_booking_amount, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_booking_amount AS DECIMAL(18,2)) END AS booking_amount,
           CASE WHEN regexp_full_match(s_cleaning_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_cleaning_fee AS DECIMAL(18,2)) END AS cleaning_fee,
           CASE WHEN regexp_full_match(s_service_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_service_fee AS DECIMAL(18,2)) END AS service_fee,
           CASE WHEN s_booking_status IN ('confirmed', 'cancelled', 'pending') THEN s_booking_status END AS booking_status,
           CASE WHEN regexp_full_match(s_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(s_created_at AS TIMESTAMP) END AS created_at
    FROM cl
),
chk AS (
    SELECT *,
           CASE WHEN booking_id IS NULL THEN 'booking_id'
                WHEN listing_id IS NULL THEN 'listing_id'
                WHEN s_booking_date IS NOT NULL AND booking_date IS NULL THEN 'booking_date'
                WHEN s_nights_booked IS NOT NULL AND nights_booked IS NULL THEN 'nights_booked'
                WHEN s_booking_amount IS NOT NULL AND booking_amount IS NULL THEN 'booking_amount'
                WHEN s_cleaning_fee IS NOT NULL AND cleaning_fee IS NULL THEN 'cleaning_fee'
                WHEN s_service_fee IS NOT NULL AND service_fee IS NULL THEN 'service_fee'
                WHEN s_booking_status IS NOT NULL AND booking_status IS NULL THEN 'booking_status'
                WHEN s_created_at IS NOT NULL AND created_at IS NULL THEN 'created_at' END AS bad_column
    FROM ty
),
v AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 0 AS landed, CAST(NULL AS TIMESTAMPTZ) AS landed_at, CAST(NULL AS VARCHAR) AS source_file,
           CAST(NULL AS BIGINT) AS line_no, 'bookings' AS origin
    FROM stg_bookings WHERE booking_id IS NOT NULL
    UNION ALL
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 1, landed_at, source_file, line_no, source_file FROM chk WHERE bad_column IS NULL AND CAST(timezone('UTC', landed_at) AS DATE) <= DATE '2025-07-10'
),
state AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at FROM v
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed DESC, landed_at DESC NULLS LAST,
        source_file DESC NULLS LAST, line_no DESC NULLS LAST, created_at DESC NULLS LAST,
        listing_id DESC NULLS LAST, booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST,
        booking_amount DESC NULLS LAST, cleaning_fee DESC NULLS LAST, service_fee DESC NULLS LAST,
        booking_status DESC NULLS LAST, origin DESC NULLS LAST) = 1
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
    FROM state b JOIN lh ON b.listing_id = lh.listing_id
),
c AS (SELECT * FROM e WHERE booking_status = 'confirmed')
SELECT is_superhost, count(booking_id) AS total_bookings,
       CAST(sum(rev) AS DECIMAL(28,2)) AS total_revenue, CAST(sum(response_rate) AS DOUBLE) / nullif(count(response_rate), 0) AS avg_response_rate
FROM c GROUP BY is_superhost
)
UNION ALL
SELECT 'superhost_conversion' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
cl AS (
    SELECT source_file, line_no, landed_at,
           booking_id AS r_booking_id, listing_id AS r_listing_id, booking_date AS r_booking_date,
           nights_booked AS r_nights_booked, booking_amount AS r_booking_amount, cleaning_fee AS r_cleaning_fee,
           service_fee AS r_service_fee, booking_status AS r_booking_status, created_at AS r_created_at,
           nullif(trim(booking_id, ' '), '') AS s_booking_id, nullif(trim(listing_id, ' '), '') AS s_listing_id,
           nullif(trim(booking_date, ' '), '') AS s_booking_date, nullif(trim(nights_booked, ' '), '') AS s_nights_booked,
           nullif(trim(booking_amount, ' '), '') AS s_booking_amount, nullif(trim(cleaning_fee, ' '), '') AS s_cleaning_fee,
           nullif(trim(service_fee, ' '), '') AS s_service_fee, nullif(trim(booking_status, ' '), '') AS s_booking_status,
           nullif(trim(created_at, ' '), '') AS s_created_at
    FROM booking_landing
),
ty AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_booking_id, '[0-9]+') THEN TRY_CAST(s_booking_id AS BIGINT) END AS booking_id,
           CASE WHEN regexp_full_match(s_listing_id, '[0-9]+') THEN TRY_CAST(s_listing_id AS BIGINT) END AS listing_id,
           CASE WHEN regexp_full_match(s_booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s_booking_date AS DATE) END AS booking_date,
           CASE WHEN regexp_full_match(s_nights_booked, '-?[0-9]+') THEN TRY_CAST(s_nights_booked AS INTEGER) END AS nights_booked,
           CASE WHEN regexp_full_match(s_booking_amount, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_booking_amount AS DECIMAL(18,2)) END AS booking_amount,
           CASE WHEN regexp_full_match(s_cleaning_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_cleaning_fee AS DECIMAL(18,2)) END AS cleaning_fee,
           CASE WHEN regexp_full_match(s_service_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_service_fee AS DECIMAL(18,2)) END AS service_fee,
           CASE WHEN s_booking_status IN ('confirmed', 'cancelled', 'pending') THEN s_booking_status END AS booking_status,
           CASE WHEN regexp_full_match(s_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(s_created_at AS TIMESTAMP) END AS created_at
    FROM cl
),
chk AS (
    SELECT *,
           CASE WHEN booking_id IS NULL THEN 'booking_id'
                WHEN listing_id IS NULL THEN 'listing_id'
                WHEN s_booking_date IS NOT NULL AND booking_date IS NULL THEN 'booking_date'
                WHEN s_nights_booked IS NOT NULL AND nights_booked IS NULL THEN 'nights_booked'
                WHEN s_booking_amount IS NOT NULL AND booking_amount IS NULL THEN 'booking_amount'
                WHEN s_cleaning_fee IS NOT NULL AND cleaning_fee IS NULL THEN 'cleaning_fee'
                WHEN s_service_fee IS NOT NULL AND service_fee IS NULL THEN 'service_fee'
                WHEN s_booking_status IS NOT NULL AND booking_status IS NULL THEN 'booking_status'
                WHEN s_created_at IS NOT NULL AND created_at IS NULL THEN 'created_at' END AS bad_column
    FROM ty
),
v AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 0 AS landed, CAST(NULL AS TIMESTAMPTZ) AS landed_at, CAST(NULL AS VARCHAR) AS source_file,
           CAST(NULL AS BIGINT) AS line_no, 'bookings' AS origin
    FROM stg_bookings WHERE booking_id IS NOT NULL
    UNION ALL
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 1, landed_at, source_file, line_no, source_file FROM chk WHERE bad_column IS NULL AND CAST(timezone('UTC', landed_at) AS DATE) <= DATE '2025-07-10'
),
state AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at FROM v
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed DESC, landed_at DESC NULLS LAST,
        source_file DESC NULLS LAST, line_no DESC NULLS LAST, created_at DESC NULLS LAST,
        listing_id DESC NULLS LAST, booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST,
        booking_amount DESC NULLS LAST, cleaning_fee DESC NULLS LAST, service_fee DESC NULLS LAST,
        booking_status DESC NULLS LAST, origin DESC NULLS LAST) = 1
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
    FROM state b JOIN lh ON b.listing_id = lh.listing_id
),
c AS (SELECT * FROM e WHERE booking_status = 'confirmed')
SELECT is_superhost, count(booking_id) AS total_bookings,
       CAST(sum(coalesce(booking_amount, 0) + coalesce(cleaning_fee, 0) + coalesce(service_fee, 0)) AS DECIMAL(28,2)) AS total_revenue, CAST(sum(response_rate) AS DOUBLE) / nullif(count(response_rate), 0) AS avg_response_rate,
       CAST(sum(nights_booked) AS DOUBLE) / nullif(count(nights_booked), 0) AS avg_nights_booked
FROM c GROUP BY is_superhost
)
UNION ALL
SELECT 'revenue_by_host' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
cl AS (
    SELECT source_file, line_no, landed_at,
           booking_id AS r_booking_id, listing_id AS r_listing_id, booking_date AS r_booking_date,
           nights_booked AS r_nights_booked, booking_amount AS r_booking_amount, cleaning_fee AS r_cleaning_fee,
           service_fee AS r_service_fee, booking_status AS r_booking_status, created_at AS r_created_at,
           nullif(trim(booking_id, ' '), '') AS s_booking_id, nullif(trim(listing_id, ' '), '') AS s_listing_id,
           nullif(trim(booking_date, ' '), '') AS s_booking_date, nullif(trim(nights_booked, ' '), '') AS s_nights_booked,
           nullif(trim(booking_amount, ' '), '') AS s_booking_amount, nullif(trim(cleaning_fee, ' '), '') AS s_cleaning_fee,
           nullif(trim(service_fee, ' '), '') AS s_service_fee, nullif(trim(booking_status, ' '), '') AS s_booking_status,
           nullif(trim(created_at, ' '), '') AS s_created_at
    FROM booking_landing
),
ty AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_booking_id, '[0-9]+') THEN TRY_CAST(s_booking_id AS BIGINT) END AS booking_id,
           CASE WHEN regexp_full_match(s_listing_id, '[0-9]+') THEN TRY_CAST(s_listing_id AS BIGINT) END AS listing_id,
           CASE WHEN regexp_full_match(s_booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s_booking_date AS DATE) END AS booking_date,
           CASE WHEN regexp_full_match(s_nights_booked, '-?[0-9]+') THEN TRY_CAST(s_nights_booked AS INTEGER) END AS nights_booked,
           CASE WHEN regexp_full_match(s_booking_amount, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_booking_amount AS DECIMAL(18,2)) END AS booking_amount,
           CASE WHEN regexp_full_match(s_cleaning_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_cleaning_fee AS DECIMAL(18,2)) END AS cleaning_fee,
           CASE WHEN regexp_full_match(s_service_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_service_fee AS DECIMAL(18,2)) END AS service_fee,
           CASE WHEN s_booking_status IN ('confirmed', 'cancelled', 'pending') THEN s_booking_status END AS booking_status,
           CASE WHEN regexp_full_match(s_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(s_created_at AS TIMESTAMP) END AS created_at
    FROM cl
),
chk AS (
    SELECT *,
           CASE WHEN booking_id IS NULL THEN 'booking_id'
                WHEN listing_id IS NULL THEN 'listing_id'
                WHEN s_booking_date IS NOT NULL AND booking_date IS NULL THEN 'booking_date'
                WHEN s_nights_booked IS NOT NULL AND nights_booked IS NULL THEN 'nights_booked'
                WHEN s_booking_amount IS NOT NULL AND booking_amount IS NULL THEN 'booking_amount'
                WHEN s_cleaning_fee IS NOT NULL AND cleaning_fee IS NULL THEN 'cleaning_fee'
                WHEN s_service_fee IS NOT NULL AND service_fee IS NULL THEN 'service_fee'
                WHEN s_booking_status IS NOT NULL AND booking_status IS NULL THEN 'booking_status'
                WHEN s_created_at IS NOT NULL AND created_at IS NULL THEN 'created_at' END AS bad_column
    FROM ty
),
v AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 0 AS landed, CAST(NULL AS TIMESTAMPTZ) AS landed_at, CAST(NULL AS VARCHAR) AS source_file,
           CAST(NULL AS BIGINT) AS line_no, 'bookings' AS origin
    FROM stg_bookings WHERE booking_id IS NOT NULL
    UNION ALL
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 1, landed_at, source_file, line_no, source_file FROM chk WHERE bad_column IS NULL AND CAST(timezone('UTC', landed_at) AS DATE) <= DATE '2025-07-10'
),
state AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at FROM v
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed DESC, landed_at DESC NULLS LAST,
        source_file DESC NULLS LAST, line_no DESC NULLS LAST, created_at DESC NULLS LAST,
        listing_id DESC NULLS LAST, booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST,
        booking_amount DESC NULLS LAST, cleaning_fee DESC NULLS LAST, service_fee DESC NULLS LAST,
        booking_status DESC NULLS LAST, origin DESC NULLS LAST) = 1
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
    FROM state b JOIN lh ON b.listing_id = lh.listing_id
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
SELECT * FROM rbh
)
UNION ALL
SELECT 'seasonal_pricing' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
cl AS (
    SELECT source_file, line_no, landed_at,
           booking_id AS r_booking_id, listing_id AS r_listing_id, booking_date AS r_booking_date,
           nights_booked AS r_nights_booked, booking_amount AS r_booking_amount, cleaning_fee AS r_cleaning_fee,
           service_fee AS r_service_fee, booking_status AS r_booking_status, created_at AS r_created_at,
           nullif(trim(booking_id, ' '), '') AS s_booking_id, nullif(trim(listing_id, ' '), '') AS s_listing_id,
           nullif(trim(booking_date, ' '), '') AS s_booking_date, nullif(trim(nights_booked, ' '), '') AS s_nights_booked,
           nullif(trim(booking_amount, ' '), '') AS s_booking_amount, nullif(trim(cleaning_fee, ' '), '') AS s_cleaning_fee,
           nullif(trim(service_fee, ' '), '') AS s_service_fee, nullif(trim(booking_status, ' '), '') AS s_booking_status,
           nullif(trim(created_at, ' '), '') AS s_created_at
    FROM booking_landing
),
ty AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_booking_id, '[0-9]+') THEN TRY_CAST(s_booking_id AS BIGINT) END AS booking_id,
           CASE WHEN regexp_full_match(s_listing_id, '[0-9]+') THEN TRY_CAST(s_listing_id AS BIGINT) END AS listing_id,
           CASE WHEN regexp_full_match(s_booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s_booking_date AS DATE) END AS booking_date,
           CASE WHEN regexp_full_match(s_nights_booked, '-?[0-9]+') THEN TRY_CAST(s_nights_booked AS INTEGER) END AS nights_booked,
           CASE WHEN regexp_full_match(s_booking_amount, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_booking_amount AS DECIMAL(18,2)) END AS booking_amount,
           CASE WHEN regexp_full_match(s_cleaning_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_cleaning_fee AS DECIMAL(18,2)) END AS cleaning_fee,
           CASE WHEN regexp_full_match(s_service_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_service_fee AS DECIMAL(18,2)) END AS service_fee,
           CASE WHEN s_booking_status IN ('confirmed', 'cancelled', 'pending') THEN s_booking_status END AS booking_status,
           CASE WHEN regexp_full_match(s_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(s_created_at AS TIMESTAMP) END AS created_at
    FROM cl
),
chk AS (
    SELECT *,
           CASE WHEN booking_id IS NULL THEN 'booking_id'
                WHEN listing_id IS NULL THEN 'listing_id'
                WHEN s_booking_date IS NOT NULL AND booking_date IS NULL THEN 'booking_date'
                WHEN s_nights_booked IS NOT NULL AND nights_booked IS NULL THEN 'nights_booked'
                WHEN s_booking_amount IS NOT NULL AND booking_amount IS NULL THEN 'booking_amount'
                WHEN s_cleaning_fee IS NOT NULL AND cleaning_fee IS NULL THEN 'cleaning_fee'
                WHEN s_service_fee IS NOT NULL AND service_fee IS NULL THEN 'service_fee'
                WHEN s_booking_status IS NOT NULL AND booking_status IS NULL THEN 'booking_status'
                WHEN s_created_at IS NOT NULL AND created_at IS NULL THEN 'created_at' END AS bad_column
    FROM ty
),
v AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 0 AS landed, CAST(NULL AS TIMESTAMPTZ) AS landed_at, CAST(NULL AS VARCHAR) AS source_file,
           CAST(NULL AS BIGINT) AS line_no, 'bookings' AS origin
    FROM stg_bookings WHERE booking_id IS NOT NULL
    UNION ALL
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 1, landed_at, source_file, line_no, source_file FROM chk WHERE bad_column IS NULL AND CAST(timezone('UTC', landed_at) AS DATE) <= DATE '2025-07-10'
),
state AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at FROM v
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed DESC, landed_at DESC NULLS LAST,
        source_file DESC NULLS LAST, line_no DESC NULLS LAST, created_at DESC NULLS LAST,
        listing_id DESC NULLS LAST, booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST,
        booking_amount DESC NULLS LAST, cleaning_fee DESC NULLS LAST, service_fee DESC NULLS LAST,
        booking_status DESC NULLS LAST, origin DESC NULLS LAST) = 1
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
    FROM state b JOIN lh ON b.listing_id = lh.listing_id
),
c AS (SELECT * FROM e WHERE booking_status = 'confirmed')
SELECT city, country, CAST(date_trunc('month', booking_date) AS DATE) AS booking_month,
       CASE WHEN month(booking_date) IN (12, 1, 2) THEN 'Winter' WHEN month(booking_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(booking_date) IN (6, 7, 8) THEN 'Summer' WHEN month(booking_date) IN (9, 10, 11) THEN 'Fall' END AS season,
       CAST(sum(price_per_night) AS DOUBLE) / nullif(count(price_per_night), 0) AS avg_price_per_night, CAST(sum(booking_amount) AS DOUBLE) / nullif(count(booking_amount), 0) AS avg_booking_amount
FROM c GROUP BY ALL
)
UNION ALL
SELECT 'seasonal_occupancy' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
cl AS (
    SELECT source_file, line_no, landed_at,
           booking_id AS r_booking_id, listing_id AS r_listing_id, booking_date AS r_booking_date,
           nights_booked AS r_nights_booked, booking_amount AS r_booking_amount, cleaning_fee AS r_cleaning_fee,
           service_fee AS r_service_fee, booking_status AS r_booking_status, created_at AS r_created_at,
           nullif(trim(booking_id, ' '), '') AS s_booking_id, nullif(trim(listing_id, ' '), '') AS s_listing_id,
           nullif(trim(booking_date, ' '), '') AS s_booking_date, nullif(trim(nights_booked, ' '), '') AS s_nights_booked,
           nullif(trim(booking_amount, ' '), '') AS s_booking_amount, nullif(trim(cleaning_fee, ' '), '') AS s_cleaning_fee,
           nullif(trim(service_fee, ' '), '') AS s_service_fee, nullif(trim(booking_status, ' '), '') AS s_booking_status,
           nullif(trim(created_at, ' '), '') AS s_created_at
    FROM booking_landing
),
ty AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_booking_id, '[0-9]+') THEN TRY_CAST(s_booking_id AS BIGINT) END AS booking_id,
           CASE WHEN regexp_full_match(s_listing_id, '[0-9]+') THEN TRY_CAST(s_listing_id AS BIGINT) END AS listing_id,
           CASE WHEN regexp_full_match(s_booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s_booking_date AS DATE) END AS booking_date,
           CASE WHEN regexp_full_match(s_nights_booked, '-?[0-9]+') THEN TRY_CAST(s_nights_booked AS INTEGER) END AS nights_booked,
           CASE WHEN regexp_full_match(s_booking_amount, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_booking_amount AS DECIMAL(18,2)) END AS booking_amount,
           CASE WHEN regexp_full_match(s_cleaning_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_cleaning_fee AS DECIMAL(18,2)) END AS cleaning_fee,
           CASE WHEN regexp_full_match(s_service_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_service_fee AS DECIMAL(18,2)) END AS service_fee,
           CASE WHEN s_booking_status IN ('confirmed', 'cancelled', 'pending') THEN s_booking_status END AS booking_status,
           CASE WHEN regexp_full_match(s_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(s_created_at AS TIMESTAMP) END AS created_at
    FROM cl
),
chk AS (
    SELECT *,
           CASE WHEN booking_id IS NULL THEN 'booking_id'
                WHEN listing_id IS NULL THEN 'listing_id'
                WHEN s_booking_date IS NOT NULL AND booking_date IS NULL THEN 'booking_date'
                WHEN s_nights_booked IS NOT NULL AND nights_booked IS NULL THEN 'nights_booked'
                WHEN s_booking_amount IS NOT NULL AND booking_amount IS NULL THEN 'booking_amount'
                WHEN s_cleaning_fee IS NOT NULL AND cleaning_fee IS NULL THEN 'cleaning_fee'
                WHEN s_service_fee IS NOT NULL AND service_fee IS NULL THEN 'service_fee'
                WHEN s_booking_status IS NOT NULL AND booking_status IS NULL THEN 'booking_status'
                WHEN s_created_at IS NOT NULL AND created_at IS NULL THEN 'created_at' END AS bad_column
    FROM ty
),
v AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 0 AS landed, CAST(NULL AS TIMESTAMPTZ) AS landed_at, CAST(NULL AS VARCHAR) AS source_file,
           CAST(NULL AS BIGINT) AS line_no, 'bookings' AS origin
    FROM stg_bookings WHERE booking_id IS NOT NULL
    UNION ALL
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 1, landed_at, source_file, line_no, source_file FROM chk WHERE bad_column IS NULL AND CAST(timezone('UTC', landed_at) AS DATE) <= DATE '2025-07-10'
),
state AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at FROM v
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed DESC, landed_at DESC NULLS LAST,
        source_file DESC NULLS LAST, line_no DESC NULLS LAST, created_at DESC NULLS LAST,
        listing_id DESC NULLS LAST, booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST,
        booking_amount DESC NULLS LAST, cleaning_fee DESC NULLS LAST, service_fee DESC NULLS LAST,
        booking_status DESC NULLS LAST, origin DESC NULLS LAST) = 1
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
    FROM state b JOIN lh ON b.listing_id = lh.listing_id
),
c AS (SELECT * FROM e WHERE booking_status = 'confirmed'),
occ AS (
    SELECT city, country, CAST(date_trunc('month', booking_date) AS DATE) AS booking_month,
           CASE WHEN month(booking_date) IN (12, 1, 2) THEN 'Winter' WHEN month(booking_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(booking_date) IN (6, 7, 8) THEN 'Summer' WHEN month(booking_date) IN (9, 10, 11) THEN 'Fall' END AS season,
           CAST(sum(nights_booked) AS BIGINT) AS total_nights_booked,
           count(DISTINCT booking_id) AS total_bookings,
           CAST(sum(nights_booked) AS DOUBLE) / nullif(count(nights_booked), 0) AS avg_nights_per_booking
    FROM c GROUP BY ALL
)
SELECT city, country, season, booking_month, total_nights_booked, total_bookings,
       avg_nights_per_booking,
       avg(total_nights_booked) OVER (PARTITION BY city, season
           ORDER BY booking_month ASC NULLS LAST, country ASC NULLS LAST
           ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS forecasted_occupancy
FROM occ
)
UNION ALL
SELECT 'monthly_trends' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
cl AS (
    SELECT source_file, line_no, landed_at,
           booking_id AS r_booking_id, listing_id AS r_listing_id, booking_date AS r_booking_date,
           nights_booked AS r_nights_booked, booking_amount AS r_booking_amount, cleaning_fee AS r_cleaning_fee,
           service_fee AS r_service_fee, booking_status AS r_booking_status, created_at AS r_created_at,
           nullif(trim(booking_id, ' '), '') AS s_booking_id, nullif(trim(listing_id, ' '), '') AS s_listing_id,
           nullif(trim(booking_date, ' '), '') AS s_booking_date, nullif(trim(nights_booked, ' '), '') AS s_nights_booked,
           nullif(trim(booking_amount, ' '), '') AS s_booking_amount, nullif(trim(cleaning_fee, ' '), '') AS s_cleaning_fee,
           nullif(trim(service_fee, ' '), '') AS s_service_fee, nullif(trim(booking_status, ' '), '') AS s_booking_status,
           nullif(trim(created_at, ' '), '') AS s_created_at
    FROM booking_landing
),
ty AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_booking_id, '[0-9]+') THEN TRY_CAST(s_booking_id AS BIGINT) END AS booking_id,
           CASE WHEN regexp_full_match(s_listing_id, '[0-9]+') THEN TRY_CAST(s_listing_id AS BIGINT) END AS listing_id,
           CASE WHEN regexp_full_match(s_booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s_booking_date AS DATE) END AS booking_date,
           CASE WHEN regexp_full_match(s_nights_booked, '-?[0-9]+') THEN TRY_CAST(s_nights_booked AS INTEGER) END AS nights_booked,
           CASE WHEN regexp_full_match(s_booking_amount, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_booking_amount AS DECIMAL(18,2)) END AS booking_amount,
           CASE WHEN regexp_full_match(s_cleaning_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_cleaning_fee AS DECIMAL(18,2)) END AS cleaning_fee,
           CASE WHEN regexp_full_match(s_service_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_service_fee AS DECIMAL(18,2)) END AS service_fee,
           CASE WHEN s_booking_status IN ('confirmed', 'cancelled', 'pending') THEN s_booking_status END AS booking_status,
           CASE WHEN regexp_full_match(s_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(s_created_at AS TIMESTAMP) END AS created_at
    FROM cl
),
chk AS (
    SELECT *,
           CASE WHEN booking_id IS NULL THEN 'booking_id'
                WHEN listing_id IS NULL THEN 'listing_id'
                WHEN s_booking_date IS NOT NULL AND booking_date IS NULL THEN 'booking_date'
                WHEN s_nights_booked IS NOT NULL AND nights_booked IS NULL THEN 'nights_booked'
                WHEN s_booking_amount IS NOT NULL AND booking_amount IS NULL THEN 'booking_amount'
                WHEN s_cleaning_fee IS NOT NULL AND cleaning_fee IS NULL THEN 'cleaning_fee'
                WHEN s_service_fee IS NOT NULL AND service_fee IS NULL THEN 'service_fee'
                WHEN s_booking_status IS NOT NULL AND booking_status IS NULL THEN 'booking_status'
                WHEN s_created_at IS NOT NULL AND created_at IS NULL THEN 'created_at' END AS bad_column
    FROM ty
),
v AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 0 AS landed, CAST(NULL AS TIMESTAMPTZ) AS landed_at, CAST(NULL AS VARCHAR) AS source_file,
           CAST(NULL AS BIGINT) AS line_no, 'bookings' AS origin
    FROM stg_bookings WHERE booking_id IS NOT NULL
    UNION ALL
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 1, landed_at, source_file, line_no, source_file FROM chk WHERE bad_column IS NULL AND CAST(timezone('UTC', landed_at) AS DATE) <= DATE '2025-07-10'
),
state AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at FROM v
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed DESC, landed_at DESC NULLS LAST,
        source_file DESC NULLS LAST, line_no DESC NULLS LAST, created_at DESC NULLS LAST,
        listing_id DESC NULLS LAST, booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST,
        booking_amount DESC NULLS LAST, cleaning_fee DESC NULLS LAST, service_fee DESC NULLS LAST,
        booking_status DESC NULLS LAST, origin DESC NULLS LAST) = 1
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
    FROM state b JOIN lh ON b.listing_id = lh.listing_id
),
c AS (SELECT * FROM e WHERE booking_status = 'confirmed'),
m AS (
    SELECT year(d) AS booking_year, month(d) AS booking_month, strftime(d, '%Y-%m') AS year_month,
           d AS month_start_date, city, country, room_type, booking_status,
           count(booking_id) AS total_bookings,
           CAST(sum(nights_booked) AS BIGINT) AS total_nights_booked,
           CAST(sum(booking_amount) AS DECIMAL(28,2)) AS total_booking_amount,
           CAST(sum(cleaning_fee) AS DECIMAL(28,2)) AS total_cleaning_fees,
           CAST(sum(service_fee) AS DECIMAL(28,2)) AS total_service_fees,
           CAST(sum(rev) AS DECIMAL(28,2)) AS total_revenue,
           CAST(sum(rev * 100) AS HUGEINT) AS rev_c, count(rev) AS rev_n,
           CAST(sum(response_rate * 100) AS HUGEINT) AS rr_h, count(response_rate) AS rr_n,
           CAST(sum(CASE WHEN is_superhost THEN 1 ELSE 0 END) AS BIGINT) AS superhost_bookings,
           max(booking_date) AS last_booking_date
    FROM (SELECT *, CAST(date_trunc('month', booking_date) AS DATE) AS d FROM e)
    GROUP BY d, city, country, room_type, booking_status
),
mt AS (
    SELECT md5(year_month || '|' || coalesce(city, 'UNKNOWN') || '|' || coalesce(room_type, 'UNKNOWN')
               || '|' || coalesce(booking_status, 'UNKNOWN')) AS month_city_roomtype_status_sk,
           booking_year, booking_month, year_month, month_start_date, city, country, room_type,
           booking_status, total_bookings, total_nights_booked, total_booking_amount,
           total_cleaning_fees, total_service_fees, total_revenue,
           CASE WHEN rev_n > 0 THEN CAST(sign(rev_c) * ((2 * abs(rev_c) + rev_n) // (2 * rev_n)) AS DOUBLE) / 100 END AS avg_booking_value,
           CASE WHEN total_nights_booked <> 0 THEN CAST(sign(total_revenue) * sign(total_nights_booked)
                * ((2 * abs(CAST(total_revenue * 100 AS HUGEINT)) + abs(total_nights_booked)) // (2 * abs(total_nights_booked))) AS DOUBLE) / 100 END AS avg_revenue_per_night,
           CASE WHEN rr_n > 0 THEN CAST((2 * rr_h + 10 * rr_n) // (20 * rr_n) AS DOUBLE) / 10 END AS avg_response_rate,
           superhost_bookings,
           CASE WHEN total_bookings > 0 THEN CAST((2000 * superhost_bookings + total_bookings) // (2 * total_bookings) AS DOUBLE) / 10 END AS superhost_booking_pct,
           last_booking_date
    FROM m
)
SELECT month_city_roomtype_status_sk, booking_year, booking_month, year_month, month_start_date, city, country, room_type, booking_status, total_bookings, total_nights_booked, total_booking_amount, total_cleaning_fees, total_service_fees, total_revenue, avg_booking_value, avg_revenue_per_night, avg_response_rate, superhost_bookings, superhost_booking_pct, last_booking_date FROM mt
)
UNION ALL
SELECT 'bookings_current', CAST(count(*) AS BIGINT) FROM (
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
cl AS (
    SELECT source_file, line_no, landed_at,
           booking_id AS r_booking_id, listing_id AS r_listing_id, booking_date AS r_booking_date,
           nights_booked AS r_nights_booked, booking_amount AS r_booking_amount, cleaning_fee AS r_cleaning_fee,
           service_fee AS r_service_fee, booking_status AS r_booking_status, created_at AS r_created_at,
           nullif(trim(booking_id, ' '), '') AS s_booking_id, nullif(trim(listing_id, ' '), '') AS s_listing_id,
           nullif(trim(booking_date, ' '), '') AS s_booking_date, nullif(trim(nights_booked, ' '), '') AS s_nights_booked,
           nullif(trim(booking_amount, ' '), '') AS s_booking_amount, nullif(trim(cleaning_fee, ' '), '') AS s_cleaning_fee,
           nullif(trim(service_fee, ' '), '') AS s_service_fee, nullif(trim(booking_status, ' '), '') AS s_booking_status,
           nullif(trim(created_at, ' '), '') AS s_created_at
    FROM booking_landing
),
ty AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_booking_id, '[0-9]+') THEN TRY_CAST(s_booking_id AS BIGINT) END AS booking_id,
           CASE WHEN regexp_full_match(s_listing_id, '[0-9]+') THEN TRY_CAST(s_listing_id AS BIGINT) END AS listing_id,
           CASE WHEN regexp_full_match(s_booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s_booking_date AS DATE) END AS booking_date,
           CASE WHEN regexp_full_match(s_nights_booked, '-?[0-9]+') THEN TRY_CAST(s_nights_booked AS INTEGER) END AS nights_booked,
           CASE WHEN regexp_full_match(s_booking_amount, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_booking_amount AS DECIMAL(18,2)) END AS booking_amount,
           CASE WHEN regexp_full_match(s_cleaning_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_cleaning_fee AS DECIMAL(18,2)) END AS cleaning_fee,
           CASE WHEN regexp_full_match(s_service_fee, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(s_service_fee AS DECIMAL(18,2)) END AS service_fee,
           CASE WHEN s_booking_status IN ('confirmed', 'cancelled', 'pending') THEN s_booking_status END AS booking_status,
           CASE WHEN regexp_full_match(s_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(s_created_at AS TIMESTAMP) END AS created_at
    FROM cl
),
chk AS (
    SELECT *,
           CASE WHEN booking_id IS NULL THEN 'booking_id'
                WHEN listing_id IS NULL THEN 'listing_id'
                WHEN s_booking_date IS NOT NULL AND booking_date IS NULL THEN 'booking_date'
                WHEN s_nights_booked IS NOT NULL AND nights_booked IS NULL THEN 'nights_booked'
                WHEN s_booking_amount IS NOT NULL AND booking_amount IS NULL THEN 'booking_amount'
                WHEN s_cleaning_fee IS NOT NULL AND cleaning_fee IS NULL THEN 'cleaning_fee'
                WHEN s_service_fee IS NOT NULL AND service_fee IS NULL THEN 'service_fee'
                WHEN s_booking_status IS NOT NULL AND booking_status IS NULL THEN 'booking_status'
                WHEN s_created_at IS NOT NULL AND created_at IS NULL THEN 'created_at' END AS bad_column
    FROM ty
),
v AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 0 AS landed, CAST(NULL AS TIMESTAMPTZ) AS landed_at, CAST(NULL AS VARCHAR) AS source_file,
           CAST(NULL AS BIGINT) AS line_no, 'bookings' AS origin
    FROM stg_bookings WHERE booking_id IS NOT NULL
    UNION ALL
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 1, landed_at, source_file, line_no, source_file FROM chk WHERE bad_column IS NULL AND CAST(timezone('UTC', landed_at) AS DATE) <= DATE '2025-07-10'
),
state AS (
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at FROM v
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed DESC, landed_at DESC NULLS LAST,
        source_file DESC NULLS LAST, line_no DESC NULLS LAST, created_at DESC NULLS LAST,
        listing_id DESC NULLS LAST, booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST,
        booking_amount DESC NULLS LAST, cleaning_fee DESC NULLS LAST, service_fee DESC NULLS LAST,
        booking_status DESC NULLS LAST, origin DESC NULLS LAST) = 1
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
    FROM state b JOIN lh ON b.listing_id = lh.listing_id
),
c AS (SELECT * FROM e WHERE booking_status = 'confirmed')
SELECT * FROM state
)
