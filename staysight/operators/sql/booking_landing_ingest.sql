WITH cl AS (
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
)
SELECT source_file, line_no, landed_at, booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status, created_at FROM chk WHERE bad_column IS NULL
