SELECT 'listings' AS child, CAST(host_id AS BIGINT) AS fk_value, count(*) AS rows FROM listings
WHERE host_id IS NOT NULL AND host_id NOT IN (SELECT host_id FROM hosts WHERE host_id IS NOT NULL)
GROUP BY host_id
UNION ALL
SELECT 'bookings', CAST(listing_id AS BIGINT), count(*) FROM bookings
WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM listings WHERE listing_id IS NOT NULL)
GROUP BY listing_id
