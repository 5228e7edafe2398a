-- Lists every load that each seat could reach; the cases take these places from the lowest up.
-- uses: waiting_cases, analyst_load
WITH places AS (
    SELECT route_key, analyst, open_load + unnest(range(1, waiting + 1)) AS load_after
    FROM analyst_load
    JOIN (SELECT route_key, count(*) AS waiting FROM waiting_cases GROUP BY ALL) USING (route_key)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY route_key ORDER BY load_after, analyst) AS queue_pos
    FROM places
)
SELECT case_id, route_key, analyst, load_after
FROM waiting_cases JOIN ranked USING (route_key, queue_pos)
