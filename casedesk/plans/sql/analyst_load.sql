-- uses: listed_cases, keyed_anchors, current_roster
WITH open_anchors AS (
    SELECT * FROM keyed_anchors WHERE case_id IN (SELECT case_id FROM listed_cases WHERE is_open)
), loaded AS (
    SELECT route_key, analyst_key, min(r.analyst) AS analyst, count(DISTINCT case_id) AS open_load
    FROM current_roster r LEFT JOIN open_anchors USING (route_key, analyst_key)
    WHERE status = 'Ativo' AND route_key IS NOT NULL AND analyst_key IS NOT NULL
    GROUP BY route_key, analyst_key
)
SELECT *,
       avg(open_load) OVER (PARTITION BY route_key) AS mean_load,
       count(*) OVER (PARTITION BY route_key) AS seats,
       row_number() OVER (PARTITION BY route_key ORDER BY open_load, analyst) AS seat_pos
FROM loaded
