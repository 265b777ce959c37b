WITH versions AS (
    SELECT host_id, host_name, is_superhost, count(*) AS rows
    FROM hosts WHERE host_id IS NOT NULL
    GROUP BY host_id, host_name, is_superhost
)
SELECT host_id, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS versions,
       count(DISTINCT host_name) AS names, count(DISTINCT is_superhost) AS flags,
       list_sort(list_distinct(list(host_name))) AS name_values
FROM versions
GROUP BY host_id
HAVING count(*) > 1
