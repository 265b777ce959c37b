WITH spelled AS (
    SELECT country, lower(trim(city, ' ')) AS city_key, city, count(*) AS rows
    FROM listings WHERE city IS NOT NULL
    GROUP BY country, lower(trim(city, ' ')), city
)
SELECT country, city_key, count(*) AS spellings, CAST(sum(rows) AS BIGINT) AS listings,
       list_sort(list(city)) AS city_values
FROM spelled
GROUP BY country, city_key
HAVING count(*) > 1
