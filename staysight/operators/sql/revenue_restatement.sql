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
    SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at, 1, landed_at, source_file, line_no, source_file FROM chk WHERE bad_column IS NULL
),
days AS (SELECT DISTINCT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM chk WHERE bad_column IS NULL AND landed_at IS NOT NULL
         UNION ALL SELECT DATE '1900-01-01'),
state AS (  -- every booking after every landing day
    SELECT day, booking_id, CAST(date_trunc('month', booking_date) AS DATE) AS booking_month, booking_status,
           coalesce(booking_amount, 0) + coalesce(cleaning_fee, 0) + coalesce(service_fee, 0) AS rev
    FROM days JOIN v ON landed = 0 OR CAST(landed_at AT TIME ZONE 'UTC' AS DATE) <= day
    QUALIFY row_number() OVER (PARTITION BY day, booking_id ORDER BY landed DESC, landed_at DESC NULLS LAST,
    source_file DESC NULLS LAST, line_no DESC NULLS LAST, created_at DESC NULLS LAST,
    listing_id DESC NULLS LAST, booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST,
    booking_amount DESC NULLS LAST, cleaning_fee DESC NULLS LAST, service_fee DESC NULLS LAST,
    booking_status DESC NULLS LAST, origin DESC NULLS LAST) = 1
),
counted AS (SELECT * FROM state WHERE booking_status = 'confirmed'),
steps AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM days),
changes AS (
    SELECT s.day, booking_id, booking_month, rev, 1 AS sign FROM steps s JOIN counted USING (day) WHERE before IS NOT NULL
    UNION ALL
    SELECT s.day, booking_id, booking_month, -rev, -1 FROM steps s JOIN counted c ON c.day = s.before
),
per_booking AS (SELECT day, booking_month, booking_id, sum(sign) AS n, sum(rev) AS change FROM changes GROUP BY ALL HAVING sum(sign) != 0 OR sum(rev) != 0),
totals AS (SELECT day, booking_month, sum(rev) AS revenue FROM counted GROUP BY ALL)
SELECT p.day AS landed_day, p.booking_month, count(*) FILTER (n > 0) AS added_bookings, count(*) FILTER (n < 0) AS removed_bookings,
       sum(change) AS revenue_change, coalesce(any_value(t.revenue), 0) AS confirmed_revenue
FROM per_booking p LEFT JOIN totals t ON p.day = t.day AND p.booking_month IS NOT DISTINCT FROM t.booking_month
GROUP BY ALL
