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
SELECT strftime(booking_date, '%Y-%m') AS year_month, count(*) AS rows,
       CAST(sum(CASE WHEN lag > 0 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(sum(CASE WHEN lag > 31 THEN 1 ELSE 0 END) AS BIGINT) AS after_1_month,
       CAST(sum(CASE WHEN lag > 92 THEN 1 ELSE 0 END) AS BIGINT) AS after_3_months,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT booking_date, CAST(created_at AS DATE) - booking_date AS lag FROM stg_bookings
      WHERE booking_date IS NOT NULL AND created_at IS NOT NULL)
GROUP BY year_month
